-- The entries whose old balance is not the new balance of the member's previous entry.
SELECT *, (old_balance::DECIMAL(28, 4) - expected_balance)::DECIMAL(28, 4) AS missing_amount
FROM (
    SELECT entry_id, member_id, added_at, lag(entry_id) OVER ledger AS previous_entry_id,
           lag(new_balance) OVER ledger AS expected_balance, old_balance
    FROM (SELECT DISTINCT * FROM account_log WHERE added_at IS NOT NULL)
    WINDOW ledger AS (PARTITION BY member_id ORDER BY added_at, entry_id)
)
WHERE previous_entry_id IS NOT NULL AND coalesce(old_balance != expected_balance, true)
