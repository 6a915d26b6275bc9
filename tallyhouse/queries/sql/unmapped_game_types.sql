-- The game types of bets and summary that the game map lacks.
-- uses: build_game_map
SELECT *
FROM (
    SELECT 'bets' AS source_table, game_type, count(*) AS row_count,
           (-coalesce(sum(net_amount), 0))::DECIMAL(28, 4) AS house_win,
           min(payout_time)::DATE AS first_date, max(payout_time)::DATE AS last_date
    FROM bets GROUP BY game_type
    UNION ALL
    SELECT 'daily_summary', game_type, count(*), coalesce(sum(house_revenue), 0)::DECIMAL(28, 4),
           min(summary_date), max(summary_date)
    FROM daily_summary GROUP BY game_type
)
WHERE game_type IS NOT NULL AND game_type NOT IN (SELECT game_type FROM build_game_map)
