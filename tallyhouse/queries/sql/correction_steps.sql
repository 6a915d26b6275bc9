-- Each reading's balance before any correction (step 0) and after each one in turn.
-- uses: unique_readings
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, product_id ORDER BY correction_id) AS step
    FROM balance_corrections
), steps AS (
    SELECT wallet_id, member_id, product_id, 0::BIGINT AS step, NULL::BIGINT AS correction_id,
           NULL::DECIMAL(28, 4) AS balance_before, balance::DECIMAL(28, 4) AS balance_after
    FROM unique_readings
    UNION ALL
    SELECT s.wallet_id, s.member_id, s.product_id, c.step, c.correction_id, s.balance_after,
           (coalesce(c.set_to, s.balance_after) + coalesce(c.add_amount, 0))::DECIMAL(28, 4)
    FROM steps s
    JOIN numbered c ON c.member_id = s.member_id AND c.product_id = s.product_id AND c.step = s.step + 1
)
SELECT * FROM steps
