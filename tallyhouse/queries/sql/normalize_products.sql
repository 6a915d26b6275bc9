-- The live products with their wallet key and the product that holds their money.
SELECT product_id, product_name,
       coalesce(legacy_key, CASE WHEN keep_case THEN product_name END, lower(product_name)) AS wallet_key,
       coalesce(shares_with, product_id) AS wallet_product_id
FROM products LEFT JOIN product_rules USING (product_id)
WHERE is_retired IS NOT TRUE
