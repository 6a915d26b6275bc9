-- The transfers into a wallet with no bet from that wallet in the following 30 minutes.
-- uses: wallet_bets, classify_transfers
SELECT DISTINCT entry_id, member_id, product_id, added_at, wallet_change
FROM classify_transfers t JOIN normalize_products p USING (product_id)
WHERE direction = 'in' AND added_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wallet_bets b
                  WHERE b.member_id = t.member_id AND b.product_id = p.wallet_product_id
                    AND bet_time BETWEEN added_at AND added_at + INTERVAL 30 MINUTE)
