-- The first step below zero of each wallet's timeline.
-- uses: wallet_timeline
SELECT member_id, product_id, step_no, kind, event_id, event_time, implied_balance,
       negative_steps, shortfall, recovered
FROM wallet_timeline
JOIN (
    SELECT member_id, product_id, min(step_no) FILTER (implied_balance < 0) AS step_no,
           count(*) FILTER (implied_balance < 0) AS negative_steps, -min(implied_balance) AS shortfall,
           arg_max(implied_balance, t.step_no) >= 0 AS recovered
    FROM wallet_timeline t GROUP BY member_id, product_id
) USING (member_id, product_id, step_no)
