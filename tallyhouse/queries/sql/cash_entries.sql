-- The dated deposits, withdrawals and bonuses.
SELECT *
FROM (
    SELECT *, CASE
        WHEN amount > 0 AND lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit')
            THEN 'deposit'
        WHEN amount < 0 AND lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment')
            THEN 'withdrawal'
        WHEN lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest') THEN 'bonus'
    END AS kind
    FROM account_log
)
WHERE kind IS NOT NULL AND added_at IS NOT NULL
