-- The house's profit per member and day, and to date.
SELECT *, (sum(house_win) OVER (PARTITION BY member_id ORDER BY summary_date))::DECIMAL(28, 4)
           AS house_win_to_date
FROM (
    SELECT summary_date, member_id, coalesce(sum(house_revenue), 0)::DECIMAL(28, 4) AS house_win,
           count(DISTINCT game_type) AS game_count
    FROM daily_summary WHERE member_id IS NOT NULL GROUP BY summary_date, member_id
)
