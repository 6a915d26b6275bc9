-- The bets that have a version on one side which the other side lacks.
-- uses: build_game_map
WITH theirs AS (
    SELECT DISTINCT bet_id, lower(player_name), payout_time + INTERVAL 8 HOUR, stake, net_amount
    FROM sport_feed WHERE is_settled AND net_amount != 0
), ours AS (
    SELECT DISTINCT bet_id, lower(player_name), payout_time, stake, net_amount
    FROM bets JOIN build_game_map USING (game_type)
    WHERE wallet_product_id IN (SELECT product_id FROM product_rules WHERE takes_refunds)
), disputed AS (
    SELECT DISTINCT bet_id FROM ((FROM theirs EXCEPT FROM ours) UNION ALL (FROM ours EXCEPT FROM theirs))
)
SELECT bet_id,
       CASE WHEN o.versions IS NULL THEN 'missing_in_bets' WHEN t.versions IS NULL THEN 'missing_in_feed'
            ELSE 'differs' END AS status,
       coalesce(t.versions, 0) AS feed_versions, coalesce(o.versions, 0) AS platform_versions,
       (coalesce(o.net, 0) - coalesce(t.net, 0))::DECIMAL(28, 4) AS net_difference
FROM disputed
LEFT JOIN (SELECT bet_id, count(*) AS versions, sum(net_amount) AS net FROM theirs GROUP BY ALL) t USING (bet_id)
LEFT JOIN (SELECT bet_id, count(*) AS versions, sum(net_amount) AS net FROM ours GROUP BY ALL) o USING (bet_id)
