-- The bets per month and provider, with all subtotals.
-- uses: build_game_map
SELECT coalesce(paid_in, 'all') AS payout_month, coalesce(offered_by, 'all') AS provider, count(*) AS bet_count,
       count(DISTINCT player_name) AS player_count, coalesce(sum(stake), 0)::DECIMAL(28, 4) AS stake_total,
       (-coalesce(sum(net_amount), 0))::DECIMAL(28, 4) AS house_win
FROM (
    SELECT *, strftime(payout_time, '%Y%m') AS paid_in, coalesce(product_id::VARCHAR, 'unmapped') AS offered_by
    FROM bets LEFT JOIN build_game_map USING (game_type) WHERE payout_time IS NOT NULL
)
GROUP BY CUBE (paid_in, offered_by)
HAVING count(*) > 0
