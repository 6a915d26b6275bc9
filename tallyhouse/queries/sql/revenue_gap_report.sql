-- The hundred members with the smallest gap on the report day.
-- uses: member_days, central_balance_at
SELECT DATE '2020-03-09' AS report_date, member_id, member_name,
       coalesce(deposit, 0) AS deposit, coalesce(withdrawal, 0) AS withdrawal, coalesce(bonus, 0) AS bonus,
       coalesce(held, 0)::DECIMAL(28, 4) AS wallet_total, coalesce(house_win, 0) AS house_win,
       coalesce(central_opening, 0)::DECIMAL(28, 4) AS central_opening,
       coalesce(net_deposit, 0) AS net_deposit, coalesce(d.gap, 0) AS gap
FROM (SELECT * FROM member_days WHERE activity_date = DATE '2020-03-09') d
FULL JOIN central_balance_at USING (member_id)
FULL JOIN (SELECT member_id, sum(closing) AS held FROM carried_balances WHERE closing > 0 GROUP BY ALL)
    USING (member_id)
LEFT JOIN members USING (member_id)
ORDER BY coalesce(d.gap, 0), member_id
LIMIT 100
