-- The distinct rows of all three runs of the report.
-- uses: gap_report_runs
SELECT DISTINCT * EXCLUDE (run) FROM gap_report_runs
