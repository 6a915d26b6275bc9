-- The members' bets with a game type that were paid in the disputed period.
SELECT bets.*, member_id
FROM bets JOIN members ON player_name = member_name
WHERE payout_time >= TIMESTAMP '2020-02-23' AND payout_time < TIMESTAMP '2020-03-02' AND game_type IS NOT NULL
