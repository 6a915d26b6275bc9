-- The readings with their balance after the last correction.
-- uses: correction_steps
SELECT wallet_id, r.member_id, r.product_id, captured_at, updated_at, balance_after AS balance
FROM unique_readings r JOIN correction_steps USING (wallet_id)
QUALIFY row_number() OVER (PARTITION BY wallet_id ORDER BY step DESC) = 1
