-- A week of nightly runs. A day's rows count if they were loaded before the next morning's run,
-- or for its final closing, before the run after that.
-- uses: build_game_map, classify_transfers, cash_entries, seed_new_members
WITH runs AS (
    SELECT day::DATE AS snapshot_date, day::DATE - 1 AS report_date, day + INTERVAL 6 HOUR AS started_at
    FROM generate_series(TIMESTAMP '2020-03-10', TIMESTAMP '2020-03-16', INTERVAL 1 DAY) days (day)
), wallets AS (
    SELECT member_id, product_id, coalesce(closing, 0) AS carried, DATE '2020-03-10' AS since FROM carried_balances
    UNION ALL
    SELECT member_id, product_id, 0, first_date FROM seed_new_members
), arrivals AS (
    SELECT summary_date AS day, member_id, wallet_product_id AS product_id, -house_revenue AS worth, loaded_at
    FROM daily_summary JOIN build_game_map USING (game_type)
    UNION ALL
    SELECT added_at::DATE, member_id, product_id, wallet_change, loaded_at
    FROM classify_transfers JOIN (SELECT DISTINCT entry_id, loaded_at FROM account_log) USING (entry_id)
), closings AS (
    SELECT snapshot_date, w.member_id, w.product_id,
           carried + coalesce(sum(worth) FILTER (loaded_at < started_at), 0) AS first_closing,
           carried + coalesce(sum(worth), 0) AS final_closing
    FROM runs JOIN wallets w ON since <= snapshot_date
    LEFT JOIN (
        FROM arrivals WHERE loaded_at < least(day + INTERVAL 54 HOUR, TIMESTAMP '2020-03-16 06:00:00')
    ) a ON a.member_id = w.member_id AND a.product_id = w.product_id AND day >= since - 1 AND day < snapshot_date
    GROUP BY snapshot_date, w.member_id, w.product_id, carried
), openings AS (
    SELECT DATE '2020-03-09' AS report_date, member_id, closing FROM carried_balances
    UNION ALL
    SELECT snapshot_date, member_id, final_closing FROM closings
), measures AS (
    SELECT snapshot_date, member_id, 'gap' AS kind, IF(cash_entries.kind = 'bonus', 0, amount) AS amount
    FROM runs JOIN cash_entries ON added_at::DATE = report_date AND loaded_at < started_at
    UNION ALL
    SELECT snapshot_date, member_id, 'gap', -house_revenue
    FROM runs JOIN daily_summary ON summary_date = report_date AND loaded_at < started_at
    WHERE member_id IS NOT NULL
    UNION ALL
    SELECT snapshot_date, member_id, 'wallet', closing FROM runs JOIN openings USING (report_date) WHERE closing > 0
    UNION ALL
    SELECT snapshot_date, member_id, 'central', IF(added_at < report_date, new_balance, old_balance) AS offer
    FROM runs JOIN account_log ON loaded_at < started_at
    WHERE added_at >= TIMESTAMP '2020-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, member_id
        ORDER BY abs(epoch_us(added_at) - epoch_us(report_date::TIMESTAMP)), offer NULLS LAST
    ) = 1
), reports AS (
    SELECT snapshot_date, member_id,
           coalesce(sum(amount) FILTER (kind = 'wallet'), 0)::DECIMAL(28, 4) AS wallet_total,
           coalesce(sum(amount) FILTER (kind = 'central'), 0)::DECIMAL(28, 4) AS central_opening,
           coalesce(sum(amount) FILTER (kind = 'gap'), 0)::DECIMAL(28, 4) AS gap
    FROM measures GROUP BY snapshot_date, member_id
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY gap, member_id) <= 100
)
SELECT snapshot_date, member_id, coalesce(first_sum, 0)::DECIMAL(28, 4) AS first_closing,
       coalesce(final_sum, 0)::DECIMAL(28, 4) AS final_closing, wallet_total, central_opening, gap
FROM (
    SELECT snapshot_date, member_id, sum(first_closing) AS first_sum, sum(final_closing) AS final_sum
    FROM closings GROUP BY ALL
) FULL JOIN reports USING (snapshot_date, member_id)
