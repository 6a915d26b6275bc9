-- Each wallet's bets since its capture, numbered and summed in payout order.
-- uses: attribute_bets
SELECT *, (sum(effect) OVER (PARTITION BY member_id, product_id ORDER BY step_no))::DECIMAL(28, 4)
           AS running_change
FROM (
    SELECT member_id, product_id,
           row_number() OVER (PARTITION BY member_id, product_id ORDER BY payout_time, bet_id, effect) AS step_no,
           bet_id, payout_time, effect
    FROM (
        SELECT *, (coalesce(net_amount, 0)
                   + coalesce(CASE WHEN bet_time <= captured_at THEN stake END, 0))::DECIMAL(28, 4) AS effect
        FROM attribute_bets WHERE payout_time >= captured_at
    )
)
