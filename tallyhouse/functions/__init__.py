"""Column expressions for timestamps, monetary amounts, IDs, text and ledger labels."""
