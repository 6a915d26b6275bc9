-- The payout times shared by several bets of one member and game type.
-- uses: disputed_bets
SELECT member_id, game_type, payout_time, count(*) AS bet_count, count(DISTINCT bet_id) AS distinct_ids,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS net_total
FROM disputed_bets
GROUP BY ALL
HAVING count(*) > 1
