-- The starting wallets and an empty one for every product that their members lack.
-- uses: starting_wallets
SELECT member_id, product_id, captured_at, balance, false AS was_added
FROM starting_wallets
UNION ALL
SELECT member_id, product_id, captured_at, 0::DECIMAL(28, 4), true
FROM (
    SELECT member_id, captured_at, unnest((SELECT list(product_id) FROM own_wallet_products)) AS product_id
    FROM (SELECT member_id, min(captured_at) AS captured_at FROM starting_wallets GROUP BY member_id)
) ANTI JOIN starting_wallets USING (member_id, product_id)
