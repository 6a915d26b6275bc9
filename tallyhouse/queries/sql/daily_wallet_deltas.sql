-- One change per day and wallet.
-- uses: wallet_movements
SELECT activity_date, member_id, product_id,
       coalesce(sum(worth) FILTER (kind = 'game'), 0)::DECIMAL(28, 4) AS game_change,
       coalesce(sum(worth) FILTER (direction = 'in'), 0)::DECIMAL(28, 4) AS inflow,
       coalesce(sum(worth) FILTER (direction = 'out'), 0)::DECIMAL(28, 4) AS outflow,
       (game_change + inflow + outflow)::DECIMAL(28, 4) AS change_total
FROM wallet_movements
WHERE activity_date IS NOT NULL AND member_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY activity_date, member_id, product_id
