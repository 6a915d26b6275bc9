-- The payout times shared by several rows of one player and game type.
SELECT player_name, game_type, payout_time, count(*) AS bet_count, min(bet_id) AS first_bet_id,
       max(bet_id) AS last_bet_id, coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS net_total
FROM bets
WHERE player_name IS NOT NULL AND game_type IS NOT NULL AND payout_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
