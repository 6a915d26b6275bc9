-- An empty wallet per product for each member who registers during the week and has none.
-- uses: own_wallet_products
SELECT member_id, unnest((SELECT list(product_id) FROM own_wallet_products)) AS product_id,
       reg_date::TIMESTAMP AS captured_at, 0::DECIMAL(28, 4) AS balance, reg_date + 1 AS first_date
FROM members
WHERE reg_date BETWEEN DATE '2020-03-09' AND DATE '2020-03-15'
  AND member_id NOT IN (SELECT member_id FROM carried_balances)
