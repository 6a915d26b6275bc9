-- Every starting wallet at the cutoff. The refund raises the opening balance only.
-- uses: capture_bet_deltas, transfer_deltas, void_bet_refunds
SELECT DATE '2020-03-07' AS snapshot_date, member_id, product_id, wallet_key, captured_at,
       (balance + coalesce(refund, 0))::DECIMAL(28, 4) AS opening,
       (coalesce(straddle_change + later_change, 0) + coalesce(net_transfer, 0))::DECIMAL(28, 4)
           AS change_total,
       (balance + change_total)::DECIMAL(28, 4) AS closing,
       TIMESTAMP '2020-03-06 23:59:59' AS as_of
FROM starting_wallets
LEFT JOIN capture_bet_deltas USING (member_id, product_id)
LEFT JOIN transfer_deltas USING (member_id, product_id)
LEFT JOIN void_bet_refunds USING (member_id, product_id)
