-- Each dated ledger entry once, with its month.
SELECT DISTINCT * EXCLUDE (loaded_at), strftime(added_at, '%Y%m') AS log_month
FROM account_log
WHERE added_at IS NOT NULL
