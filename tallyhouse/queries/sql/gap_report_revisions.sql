-- The members whose row differs between the morning run and its rerun.
-- uses: gap_report_runs
SELECT report_date, member_id,
       CASE WHEN min(run) = 2 THEN 'entered' WHEN max(run) = 1 THEN 'left' ELSE 'changed' END AS revision,
       min(gap) FILTER (run = 1) AS earlier_gap, min(gap) FILTER (run = 2) AS later_gap
FROM (
    SELECT * EXCLUDE (run), min(run) AS run FROM gap_report_runs WHERE run <= 2 GROUP BY ALL HAVING count(*) = 1
)
GROUP BY report_date, member_id
