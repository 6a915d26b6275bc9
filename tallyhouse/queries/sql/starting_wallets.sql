-- The wallets that were read, and empty ones for members who registered during the rebuild period.
-- uses: latest_readings, own_wallet_products
SELECT member_id, product_id, wallet_key, captured_at, balance::DECIMAL(28, 4) AS balance, seeded
FROM (
    SELECT member_id, product_id, captured_at, balance, false AS seeded
    FROM latest_readings
    WHERE product_id NOT IN (SELECT product_id FROM product_rules WHERE shares_with IS NOT NULL)
    UNION ALL
    SELECT member_id, unnest((SELECT list(product_id) FROM own_wallet_products)),
           TIMESTAMP '2020-02-15', 0, true
    FROM members
    WHERE reg_date >= DATE '2020-02-15' AND reg_date < DATE '2020-03-07'
      AND member_id NOT IN (SELECT member_id FROM extract_wallet_snapshot)
) LEFT JOIN normalize_products USING (product_id)
