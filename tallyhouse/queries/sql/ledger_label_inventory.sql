-- Every label with its treatment and volume.
-- uses: classify_transfers
SELECT entry_type,
       CASE WHEN entry_id IN (SELECT entry_id FROM classify_transfers WHERE product_id IS NOT NULL)
                THEN 'transfer'
            WHEN entry_type LIKE 'main to %' OR entry_type LIKE '% to main' THEN 'unknown_wallet'
            WHEN lower(entry_type) IN ('thirdpayment', 'payment to deposit', 'payment-withdrawal',
                                       'payment-adjustment', 'affiliatewallettrans', 'payment-batchadjuest')
                THEN 'cash'
            ELSE 'ignored' END AS treatment,
       count(*) AS row_count, count(DISTINCT member_id) AS member_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 4) AS amount_total,
       min(added_at) AS first_seen, max(added_at) AS last_seen
FROM account_log
WHERE entry_type IS NOT NULL
GROUP BY 1, 2
