-- One product per game type: an alias beats a product's own name, then the smallest id wins.
-- uses: normalize_products
SELECT game_type, product_id, wallet_key, wallet_product_id, from_alias
FROM (
    SELECT unnest(game_types) AS game_type, p.*, true AS from_alias
    FROM normalize_products p JOIN game_aliases USING (wallet_key)
    UNION ALL
    SELECT product_name, p.*, false
    FROM normalize_products p
    WHERE wallet_key NOT IN (SELECT wallet_key FROM game_aliases)
)
WHERE game_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_type ORDER BY from_alias DESC, product_id) = 1
