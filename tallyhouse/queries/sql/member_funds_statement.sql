-- Each member's funds at both ends of the report day, and the change that is left unexplained.
-- uses: roll_forward_day, central_balance_daily, member_days
WITH parts AS (
    SELECT member_id, opening, closing FROM roll_forward_day
    UNION ALL BY NAME
    SELECT member_id, central_opening AS opening FROM central_balance_daily WHERE balance_date = DATE '2020-03-09'
    UNION ALL BY NAME
    SELECT member_id, central_opening AS closing FROM central_balance_daily WHERE balance_date = DATE '2020-03-10'
    UNION ALL BY NAME
    SELECT member_id, net_deposit, bonus, house_win FROM member_days WHERE activity_date = DATE '2020-03-09'
)
SELECT *, (closing_funds - opening_funds - net_deposit - bonus + house_win)::DECIMAL(28, 4) AS unexplained
FROM (
    SELECT member_id,
           coalesce(sum(opening), 0)::DECIMAL(28, 4) AS opening_funds,
           coalesce(sum(closing), 0)::DECIMAL(28, 4) AS closing_funds,
           coalesce(sum(net_deposit), 0)::DECIMAL(28, 4) AS net_deposit,
           coalesce(sum(bonus), 0)::DECIMAL(28, 4) AS bonus,
           coalesce(sum(house_win), 0)::DECIMAL(28, 4) AS house_win
    FROM parts GROUP BY member_id
)
