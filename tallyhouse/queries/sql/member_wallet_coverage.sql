-- The products read and the live products not read, per member.
-- uses: normalize_products
SELECT member_id, product_ids, len(product_ids) AS product_count,
       coalesce((SELECT list(product_id ORDER BY product_id) FROM normalize_products
                 WHERE NOT list_contains(product_ids, product_id)), []) AS missing_product_ids,
       first_captured_at
FROM (
    SELECT member_id, list_sort(list(DISTINCT product_id)) AS product_ids, min(captured_at) AS first_captured_at
    FROM wallet_snapshot GROUP BY member_id
)
