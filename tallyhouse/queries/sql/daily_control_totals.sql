-- Each day's movements by kind, split by what became of them.
-- uses: backfill_balances
SELECT activity_date, kind, count(m.kind) AS row_count,
       coalesce(sum(worth), 0)::DECIMAL(28, 4) AS total_change,
       coalesce(sum(worth) FILTER (snapshot_date IS NOT NULL), 0)::DECIMAL(28, 4) AS applied,
       coalesce(sum(worth) FILTER (m.product_id IS NULL), 0)::DECIMAL(28, 4) AS unmapped,
       (total_change - applied - unmapped)::DECIMAL(28, 4) AS no_wallet
FROM (
    SELECT day::DATE AS activity_date, unnest(['game', 'transfer']) AS kind
    FROM generate_series(DATE '2020-03-09', DATE '2020-03-15', INTERVAL 1 DAY) days (day)
)
LEFT JOIN wallet_movements m USING (activity_date, kind)
LEFT JOIN backfill_balances b
  ON b.member_id = m.member_id AND b.product_id = m.product_id AND snapshot_date = activity_date + 1
GROUP BY activity_date, kind
