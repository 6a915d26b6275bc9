-- For each date, the hundred members with the smallest gap over the seven days that end on it.
-- uses: member_days
SELECT report_date, member_id,
       (row_number() OVER (PARTITION BY report_date ORDER BY gap, member_id))::INTEGER AS gap_rank,
       active_days, net_deposit, house_win, gap
FROM (
    SELECT day::DATE AS report_date, member_id, count(*)::INTEGER AS active_days,
           sum(net_deposit)::DECIMAL(28, 4) AS net_deposit, sum(house_win)::DECIMAL(28, 4) AS house_win,
           sum(gap)::DECIMAL(28, 4) AS gap
    FROM generate_series(DATE '2020-02-15', DATE '2020-03-16', INTERVAL 1 DAY) days (day)
    JOIN member_days ON activity_date BETWEEN day::DATE - 6 AND day::DATE
    GROUP BY ALL
)
QUALIFY gap_rank <= 100
