-- Three runs of the report, each seeing the rows loaded before it.
-- uses: cash_entries, roll_forward_day
WITH runs (run, report_date, started_at) AS (
    VALUES (1, DATE '2020-03-09', TIMESTAMP '2020-03-10 06:00:00'),
           (2, DATE '2020-03-09', TIMESTAMP 'infinity'),
           (3, DATE '2020-03-10', TIMESTAMP 'infinity')
), openings AS (
    SELECT DATE '2020-03-09' AS report_date, member_id, closing FROM carried_balances
    UNION ALL
    SELECT snapshot_date, member_id, closing FROM roll_forward_day
), measures AS (
    SELECT run, member_id, kind, amount
    FROM runs JOIN cash_entries ON added_at::DATE = report_date AND loaded_at < started_at
    UNION ALL
    SELECT run, member_id, 'house_win', house_revenue
    FROM runs JOIN daily_summary ON summary_date = report_date AND loaded_at < started_at
    WHERE member_id IS NOT NULL
    UNION ALL
    SELECT run, member_id, 'wallet', closing FROM runs JOIN openings USING (report_date) WHERE closing > 0
    UNION ALL
    SELECT run, member_id, 'central',
           CASE WHEN added_at < report_date THEN new_balance ELSE old_balance END AS offer
    FROM runs JOIN account_log ON loaded_at < started_at
    WHERE added_at >= TIMESTAMP '2020-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY run, member_id
        ORDER BY abs(epoch_us(added_at) - epoch_us(report_date::TIMESTAMP)), offer NULLS LAST
    ) = 1
), totals AS (
    SELECT run, member_id,
           coalesce(sum(amount) FILTER (kind = 'deposit'), 0)::DECIMAL(28, 4) AS deposit,
           coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0)::DECIMAL(28, 4) AS withdrawal,
           coalesce(sum(amount) FILTER (kind = 'bonus'), 0)::DECIMAL(28, 4) AS bonus,
           coalesce(sum(amount) FILTER (kind = 'wallet'), 0)::DECIMAL(28, 4) AS wallet_total,
           coalesce(sum(amount) FILTER (kind = 'house_win'), 0)::DECIMAL(28, 4) AS house_win,
           coalesce(sum(amount) FILTER (kind = 'central'), 0)::DECIMAL(28, 4) AS central_opening,
           (deposit + withdrawal)::DECIMAL(28, 4) AS net_deposit,
           (net_deposit - house_win)::DECIMAL(28, 4) AS gap
    FROM measures GROUP BY run, member_id
), leaders AS (
    SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY run ORDER BY gap, member_id) <= 100
)
SELECT run, report_date, member_id, member_name, leaders.* EXCLUDE (run, member_id)
FROM leaders JOIN runs USING (run) LEFT JOIN members USING (member_id)
