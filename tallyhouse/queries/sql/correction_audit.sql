-- What each correction did to the latest reading of its wallet.
-- uses: latest_readings
SELECT c.correction_id, c.member_id, c.product_id,
       (SELECT count(*) FROM unique_readings r
        WHERE r.member_id = c.member_id AND r.product_id = c.product_id) AS readings_hit,
       s.balance_before, s.balance_after
FROM balance_corrections c
LEFT JOIN latest_readings l ON l.member_id = c.member_id AND l.product_id = c.product_id
LEFT JOIN correction_steps s ON s.wallet_id = l.wallet_id AND s.correction_id = c.correction_id
