-- The ledger's transfers with their direction and product.
-- uses: normalize_products
SELECT entry_id, member_id, added_at, direction, wallet_key,
       (SELECT min(product_id) FROM normalize_products p WHERE p.wallet_key = t.wallet_key) AS product_id,
       -amount AS wallet_change
FROM (
    SELECT *, 'in' AS direction, substr(entry_type, 9) AS wallet_key
    FROM account_log WHERE starts_with(entry_type, 'main to ')
    UNION ALL
    SELECT *, 'out', substr(entry_type, 1, length(entry_type) - 8)
    FROM account_log WHERE NOT starts_with(entry_type, 'main to ') AND ends_with(entry_type, ' to main')
) t
