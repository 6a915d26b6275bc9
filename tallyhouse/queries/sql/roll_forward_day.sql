-- The first snapshot after the carried one.
-- uses: backfill_balances
SELECT * FROM backfill_balances WHERE snapshot_date = DATE '2020-03-10'
