-- Both trails interleaved, with the balance after each step.
-- uses: bet_trail, transfer_trail
WITH both_trails AS (
    SELECT member_id, product_id, 'bet' AS kind, bet_id AS event_id, payout_time AS event_time, effect
    FROM bet_trail
    UNION ALL
    SELECT member_id, product_id, 'transfer', entry_id, added_at, effect FROM transfer_trail
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY member_id, product_id ORDER BY event_time, kind, event_id, effect
    ) AS step_no
    FROM both_trails
)
SELECT member_id, product_id, step_no, kind, event_id, event_time, effect,
       (sum(effect) OVER (PARTITION BY member_id, product_id ORDER BY step_no))::DECIMAL(28, 4) AS running_change,
       (balance + running_change)::DECIMAL(28, 4) AS implied_balance
FROM numbered JOIN starting_wallets USING (member_id, product_id)
