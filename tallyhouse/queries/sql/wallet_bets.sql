-- The bets of known players on known games, with their wallet.
-- uses: build_game_map
SELECT bet_id, member_id, wallet_product_id AS product_id, game_type, bet_time, payout_time, stake, net_amount
FROM bets JOIN members ON player_name = member_name JOIN build_game_map USING (game_type)
