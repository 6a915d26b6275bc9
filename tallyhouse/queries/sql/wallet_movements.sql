-- Every summary row and transfer as a dated change; member and product may be unknown.
-- uses: build_game_map, classify_transfers
SELECT summary_date AS activity_date, member_id, wallet_product_id AS product_id, 'game' AS kind,
       NULL AS direction, -house_revenue AS worth, -house_revenue_by_bet AS worth_by_bet
FROM daily_summary LEFT JOIN build_game_map USING (game_type)
UNION ALL
SELECT added_at::DATE, member_id, product_id, 'transfer', direction, wallet_change, wallet_change
FROM classify_transfers
