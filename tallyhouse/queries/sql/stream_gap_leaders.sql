-- The hundred members with the smallest gap on each day.
-- uses: member_days
SELECT activity_date AS report_date, member_id,
       (row_number() OVER (PARTITION BY activity_date ORDER BY gap, member_id))::INTEGER AS gap_rank,
       net_deposit, house_win, gap
FROM member_days
QUALIFY gap_rank <= 100
