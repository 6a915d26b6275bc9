-- The hundred most negative rebuilt wallets that changed, apart from exempt products.
-- uses: rebuild_balances
SELECT member_id, product_id, wallet_key, opening, change_total, closing,
       row_number() OVER (ORDER BY closing, member_id, product_id) AS worst_rank
FROM rebuild_balances
WHERE change_total != 0 AND closing < 0
  AND product_id NOT IN (SELECT product_id FROM product_rules WHERE audit_exempt)
QUALIFY worst_rank <= 100
