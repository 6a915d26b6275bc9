-- The report day's bets and transfers of each wallet, with the balance after each step.
-- uses: roll_forward_day, wallet_bets
WITH of_the_day AS (
    SELECT member_id, product_id, opening, 'bet' AS kind, bet_id AS event_id, payout_time AS event_time,
           coalesce(net_amount, 0) + coalesce(CASE WHEN bet_time <= captured_at THEN stake END, 0) AS change
    FROM wallet_bets JOIN roll_forward_day USING (member_id, product_id)
    WHERE payout_time::DATE = DATE '2020-03-09'
    UNION ALL
    SELECT member_id, product_id, opening, 'transfer', entry_id, added_at, coalesce(wallet_change, 0)
    FROM classify_transfers JOIN roll_forward_day USING (member_id, product_id)
    WHERE added_at::DATE = DATE '2020-03-09'
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY member_id, product_id ORDER BY event_time, kind, event_id, change
    ) AS step_no
    FROM of_the_day
)
SELECT member_id, product_id, step_no, kind, event_id, event_time, change::DECIMAL(28, 4) AS effect,
       (sum(change) OVER (PARTITION BY member_id, product_id ORDER BY step_no))::DECIMAL(28, 4) AS running_change,
       (opening + running_change)::DECIMAL(28, 4) AS implied_balance
FROM numbered
