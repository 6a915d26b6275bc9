-- The week's daily changes whose wallet is not in the next day's snapshot.
-- uses: backfill_balances
SELECT activity_date, member_id, product_id, change_total,
       CASE WHEN product_id IN (SELECT product_id FROM product_rules WHERE shares_with IS NOT NULL)
                THEN 'shared_product'
            WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
            WHEN NOT EXISTS (SELECT 1 FROM backfill_balances b
                             WHERE b.member_id = d.member_id AND snapshot_date = activity_date + 1)
                THEN 'untracked_member'
            ELSE 'missing_product' END AS reason
FROM daily_wallet_deltas d
WHERE activity_date BETWEEN DATE '2020-03-09' AND DATE '2020-03-15'
  AND NOT EXISTS (SELECT 1 FROM backfill_balances b
                  WHERE b.member_id = d.member_id AND b.product_id = d.product_id
                    AND snapshot_date = activity_date + 1)
