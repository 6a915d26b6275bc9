-- Three ranked lists of negative wallets for the rebuilt snapshot and each daily one.
-- uses: rebuild_balances, backfill_balances
WITH negative AS (
    SELECT * FROM (FROM rebuild_balances UNION ALL BY NAME FROM backfill_balances) WHERE closing < 0
), listed AS (
    SELECT *, 'newly_negative' AS list_name, NULL AS most FROM negative WHERE opening >= 0
    UNION ALL
    SELECT *, 'worst_new', 10 FROM negative WHERE opening >= 0 AND product_id != 14
    UNION ALL
    SELECT *, 'active_negative', 100 FROM negative
    WHERE change_total != 0 AND product_id NOT IN (SELECT product_id FROM product_rules WHERE audit_exempt)
)
SELECT snapshot_date, list_name, member_id, product_id,
       row_number() OVER (one_list ORDER BY closing, member_id, product_id) AS worst_rank,
       wallet_key, opening, change_total, closing, count(*) OVER one_list AS qualifying_count
FROM listed
WINDOW one_list AS (PARTITION BY snapshot_date, list_name)
QUALIFY most IS NULL OR worst_rank <= most
