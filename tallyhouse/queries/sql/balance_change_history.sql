-- A period starts on a wallet's first date and on every date on which it changed.
-- uses: backfill_balances
SELECT member_id, product_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY member_id, product_id ORDER BY snapshot_date) AS valid_to,
       closing
FROM (
    SELECT * FROM backfill_balances
    QUALIFY change_total != 0 OR snapshot_date = min(snapshot_date) OVER (PARTITION BY member_id, product_id)
)
