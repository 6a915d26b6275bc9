-- The bets of the rebuild period that reach a starting wallet.
-- uses: wallet_bets, starting_wallets
SELECT b.*, captured_at
FROM wallet_bets b JOIN starting_wallets USING (member_id, product_id)
WHERE payout_time >= TIMESTAMP '2020-02-15' AND payout_time < TIMESTAMP '2020-03-07'
