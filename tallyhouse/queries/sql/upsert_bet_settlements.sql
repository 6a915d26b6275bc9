-- The latest settlement of each bet.
SELECT *
FROM bets
QUALIFY row_number() OVER (
    PARTITION BY bet_id
    ORDER BY payout_time DESC NULLS LAST, loaded_at DESC, net_amount DESC NULLS LAST, stake DESC NULLS LAST,
             bet_time DESC NULLS LAST, game_type DESC NULLS LAST, player_name DESC NULLS LAST
) = 1
