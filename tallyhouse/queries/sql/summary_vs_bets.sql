-- The days, members and game types on which the summary differs from the bets.
SELECT activity_date, member_id, game_type, summary_revenue, bet_revenue,
       (coalesce(summary_revenue, 0) - coalesce(bet_revenue, 0))::DECIMAL(28, 4) AS difference
FROM (
    SELECT summary_date AS activity_date, member_id, game_type,
           coalesce(sum(house_revenue), 0)::DECIMAL(28, 4) AS summary_revenue
    FROM daily_summary WHERE member_id IS NOT NULL AND game_type IS NOT NULL GROUP BY ALL
)
FULL JOIN (
    SELECT payout_time::DATE AS activity_date, member_id, game_type,
           (-coalesce(sum(net_amount), 0))::DECIMAL(28, 4) AS bet_revenue
    FROM bets JOIN members ON player_name = member_name
    WHERE payout_time IS NOT NULL AND game_type IS NOT NULL GROUP BY ALL
) USING (activity_date, member_id, game_type)
WHERE difference != 0
