-- The report of the first day after the rebuild, with each member's wallets at the end of that day.
-- uses: rebuild_balances, daily_wallet_deltas, member_days, nearest_central_offers
WITH wallets AS (
    SELECT member_id, product_id, coalesce(closing, 0) AS opening FROM rebuild_balances
    UNION ALL
    SELECT member_id, unnest((SELECT list(product_id) FROM own_wallet_products)), 0
    FROM members
    WHERE reg_date = DATE '2020-03-07' AND member_id NOT IN (SELECT member_id FROM rebuild_balances)
), holdings AS (
    SELECT member_id, sum(opening) FILTER (opening > 0) AS held,
           sum(opening + coalesce(change_total, 0)) AS closed
    FROM wallets
    LEFT JOIN (SELECT * FROM daily_wallet_deltas WHERE activity_date = DATE '2020-03-07')
        USING (member_id, product_id)
    GROUP BY member_id
)
SELECT DATE '2020-03-07' AS report_date, member_id, member_name,
       coalesce(deposit, 0) AS deposit, coalesce(withdrawal, 0) AS withdrawal, coalesce(bonus, 0) AS bonus,
       coalesce(held, 0)::DECIMAL(28, 4) AS wallet_total, coalesce(house_win, 0) AS house_win,
       coalesce(central_opening, 0)::DECIMAL(28, 4) AS central_opening,
       coalesce(net_deposit, 0) AS net_deposit, coalesce(d.gap, 0) AS gap,
       coalesce(closed, 0)::DECIMAL(28, 4) AS wallet_closing
FROM (SELECT * FROM member_days WHERE activity_date = DATE '2020-03-07') d
FULL JOIN (SELECT * FROM nearest_central_offers WHERE balance_date = DATE '2020-03-07') USING (member_id)
FULL JOIN (SELECT member_id FROM holdings WHERE held > 0) USING (member_id)
LEFT JOIN holdings USING (member_id)
LEFT JOIN members USING (member_id)
ORDER BY coalesce(d.gap, 0), member_id
LIMIT 100
