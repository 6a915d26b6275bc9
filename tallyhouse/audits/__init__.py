"""Data quality checks that detect and diagnose errors in the inputs and derived balances."""
