-- The ledger entries from February until the cutoff, with their month.
SELECT * EXCLUDE (loaded_at), strftime(added_at, '%Y%m') AS log_month
FROM account_log
WHERE added_at >= TIMESTAMP '2020-02-01' AND added_at < TIMESTAMP '2020-03-07'
