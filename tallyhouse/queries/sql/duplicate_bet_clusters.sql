-- The transitive closure of "same wager, placed or paid at the same time".
WITH RECURSIVE links AS (
    SELECT a.bet_id, b.bet_id AS other
    FROM bets a JOIN bets b USING (player_name, game_type, stake, net_amount, bet_time)
    WHERE a.bet_id != b.bet_id
    UNION
    SELECT a.bet_id, b.bet_id
    FROM bets a JOIN bets b USING (player_name, game_type, stake, net_amount, payout_time)
    WHERE a.bet_id != b.bet_id
), reached AS (
    SELECT bet_id, bet_id AS other FROM links
    UNION
    SELECT reached.bet_id, links.other FROM reached JOIN links ON links.bet_id = reached.other
)
SELECT bet_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY bet_id
