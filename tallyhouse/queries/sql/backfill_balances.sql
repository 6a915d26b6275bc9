-- Every tracked wallet on every date of the week, with the running sum of its daily changes.
-- uses: daily_wallet_deltas, seed_new_members
WITH wallets AS (
    SELECT member_id, product_id, captured_at, coalesce(closing, 0) AS carried, DATE '2020-03-10' AS since
    FROM carried_balances
    UNION ALL
    SELECT * FROM seed_new_members
), wallet_days AS (
    SELECT *, unnest(generate_series(since, DATE '2020-03-16', INTERVAL 1 DAY))::DATE - 1 AS activity_date
    FROM wallets
), running AS (
    SELECT w.*, coalesce(change_total, 0) AS change,
           carried + sum(change) OVER (PARTITION BY member_id, product_id ORDER BY activity_date) AS balance
    FROM wallet_days w LEFT JOIN daily_wallet_deltas USING (activity_date, member_id, product_id)
)
SELECT activity_date + 1 AS snapshot_date, member_id, product_id, wallet_key, captured_at,
       (balance - change)::DECIMAL(28, 4) AS opening, change::DECIMAL(28, 4) AS change_total,
       balance::DECIMAL(28, 4) AS closing, activity_date + TIME '23:59:59' AS as_of
FROM running LEFT JOIN normalize_products USING (product_id)
