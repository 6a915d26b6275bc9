-- The bets and transfers at each sharing product, from the shared wallet's capture to the cutoff.
-- uses: build_game_map, classify_transfers, starting_wallets
SELECT e.member_id, e.product_id, shares_with AS primary_product_id,
       count(bet_id) AS moved_bets,
       (coalesce(sum(net_amount), 0) + coalesce(sum(stake) FILTER (bet_time <= captured_at), 0))::DECIMAL(28, 4)
           AS moved_change,
       count(entry_id) AS dropped_transfers, coalesce(sum(wallet_change), 0)::DECIMAL(28, 4) AS dropped_change
FROM (
    SELECT member_id, product_id, bet_id, bet_time, stake, net_amount, payout_time AS happened_at
    FROM bets JOIN members ON player_name = member_name JOIN build_game_map USING (game_type)
    UNION ALL BY NAME
    SELECT member_id, product_id, entry_id, wallet_change, added_at AS happened_at FROM classify_transfers
) e
JOIN product_rules USING (product_id)
JOIN starting_wallets w ON w.member_id = e.member_id AND w.product_id = shares_with
WHERE happened_at >= captured_at AND happened_at < TIMESTAMP '2020-03-07'
GROUP BY ALL
