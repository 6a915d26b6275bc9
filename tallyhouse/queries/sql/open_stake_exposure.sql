-- Every whole hour joined to the bets that are open at it.
-- uses: build_game_map
SELECT hour_mark, wallet_product_id AS product_id, count(*) AS open_bets,
       coalesce(sum(stake), 0)::DECIMAL(28, 4) AS open_stake
FROM generate_series(TIMESTAMP '2020-02-15', TIMESTAMP '2020-03-07', INTERVAL 1 HOUR) hours (hour_mark)
JOIN bets ON bet_time <= hour_mark AND hour_mark <= payout_time
JOIN build_game_map USING (game_type)
GROUP BY hour_mark, wallet_product_id
