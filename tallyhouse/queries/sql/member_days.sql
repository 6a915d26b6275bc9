-- Every day on which a member had cash flow or a game result.
-- uses: cash_flow_summary, house_win_loss
SELECT activity_date, member_id,
       coalesce(c.deposit, 0) AS deposit, coalesce(c.withdrawal, 0) AS withdrawal,
       coalesce(c.bonus, 0) AS bonus, coalesce(c.net_deposit, 0) AS net_deposit,
       coalesce(h.house_win, 0) AS house_win,
       (coalesce(c.net_deposit, 0) - coalesce(h.house_win, 0))::DECIMAL(28, 4) AS gap
FROM cash_flow_summary c
FULL JOIN (SELECT summary_date AS activity_date, member_id, house_win FROM house_win_loss) h
    USING (activity_date, member_id)
