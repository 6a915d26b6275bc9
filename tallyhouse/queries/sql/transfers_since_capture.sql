-- The transfers of each starting wallet from its capture until the cutoff.
-- uses: classify_transfers, starting_wallets
SELECT t.*
FROM classify_transfers t JOIN starting_wallets USING (member_id, product_id)
WHERE added_at >= captured_at AND added_at < TIMESTAMP '2020-03-07'
