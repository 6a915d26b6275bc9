-- Each reading of a sharing product beside the reading of the wallet that it uses.
-- uses: latest_readings
SELECT s.member_id, s.product_id, shares_with AS primary_product_id, s.balance, p.balance AS primary_balance,
       abs(epoch_us(s.captured_at) - epoch_us(p.captured_at)) AS apart_micros,
       CASE WHEN p.wallet_id IS NULL THEN 'no_primary'
            WHEN s.balance IS NULL OR p.balance IS NULL THEN 'unknown'
            WHEN s.balance = p.balance THEN 'same'
            ELSE 'differs' END AS status
FROM latest_readings s
JOIN product_rules r ON r.product_id = s.product_id AND shares_with IS NOT NULL
LEFT JOIN latest_readings p ON p.member_id = s.member_id AND p.product_id = shares_with
