-- The disputed bets on the providers' clock, with the net total of their member and game type.
-- uses: disputed_bets
SELECT bet_id, member_id, player_name, game_type, bet_time - INTERVAL 8 HOUR AS bet_time_utc,
       payout_time - INTERVAL 8 HOUR AS payout_time_utc, stake, net_amount,
       coalesce(sum(net_amount) OVER (PARTITION BY member_id, game_type), 0)::DECIMAL(28, 4) AS net_total
FROM disputed_bets
