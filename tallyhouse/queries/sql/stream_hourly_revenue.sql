-- The distinct settlements per hour and wallet product.
-- uses: build_game_map
SELECT date_trunc('hour', payout_time) AS hour_start, wallet_product_id AS product_id, count(*) AS bet_count,
       coalesce(sum(stake), 0)::DECIMAL(28, 4) AS stake_total,
       (-coalesce(sum(net_amount), 0))::DECIMAL(28, 4) AS house_win
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bets WHERE payout_time IS NOT NULL)
JOIN build_game_map USING (game_type)
GROUP BY hour_start, wallet_product_id
