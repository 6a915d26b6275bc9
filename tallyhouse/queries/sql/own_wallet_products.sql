-- The live products that have a wallet of their own.
-- uses: normalize_products
SELECT product_id
FROM normalize_products
WHERE product_id NOT IN (SELECT product_id FROM product_rules WHERE shares_with IS NOT NULL)
