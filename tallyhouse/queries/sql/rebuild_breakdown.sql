-- Every starting wallet with the terms of its rebuilt balance.
-- uses: capture_bet_deltas, transfer_deltas, void_bet_refunds
SELECT member_id, product_id, balance,
       coalesce(straddle_change, 0) AS straddle_change, coalesce(later_change, 0) AS later_change,
       coalesce(at_capture, 0)::DECIMAL(28, 4) AS counted_twice,
       coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow, coalesce(refund, 0) AS refund
FROM starting_wallets
LEFT JOIN capture_bet_deltas USING (member_id, product_id)
LEFT JOIN transfer_deltas USING (member_id, product_id)
LEFT JOIN void_bet_refunds USING (member_id, product_id)
LEFT JOIN (
    SELECT member_id, product_id, sum(net_amount) AS at_capture
    FROM attribute_bets WHERE bet_time = captured_at GROUP BY ALL
) USING (member_id, product_id)
