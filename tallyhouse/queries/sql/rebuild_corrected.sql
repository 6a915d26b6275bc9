-- The rebuild with only strictly later bets in the second sum, and with the refund carried forward.
-- uses: rebuild_balances
SELECT member_id, product_id, opening, mended::DECIMAL(28, 4) AS change_total,
       (opening + mended)::DECIMAL(28, 4) AS closing,
       (opening + mended - reported)::DECIMAL(28, 4) AS difference
FROM (
    SELECT member_id, product_id, opening, closing AS reported,
           coalesce(straddle_change, 0) + coalesce(strictly_later, 0) + coalesce(net_transfer, 0) AS mended
    FROM rebuild_balances
    LEFT JOIN capture_bet_deltas USING (member_id, product_id)
    LEFT JOIN transfer_deltas USING (member_id, product_id)
    LEFT JOIN (
        SELECT member_id, product_id, sum(net_amount) AS strictly_later
        FROM attribute_bets WHERE bet_time > captured_at GROUP BY ALL
    ) USING (member_id, product_id)
)
