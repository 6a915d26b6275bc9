-- The first snapshot, and the part of each closing that came too late for the morning run.
-- uses: roll_forward_day
WITH late AS (
    SELECT member_id, wallet_product_id AS product_id, -house_revenue AS worth
    FROM daily_summary JOIN build_game_map USING (game_type)
    WHERE summary_date = DATE '2020-03-09' AND loaded_at >= TIMESTAMP '2020-03-10 06:00:00'
    UNION ALL
    SELECT member_id, product_id, wallet_change
    FROM classify_transfers
    WHERE added_at::DATE = DATE '2020-03-09'
      AND entry_id IN (SELECT entry_id FROM account_log WHERE loaded_at >= TIMESTAMP '2020-03-10 06:00:00')
)
SELECT snapshot_date, member_id, product_id, opening, change_total, closing,
       (closing - coalesce(missed, 0))::DECIMAL(28, 4) AS first_closing,
       coalesce(missed, 0)::DECIMAL(28, 4) AS restated
FROM roll_forward_day
LEFT JOIN (SELECT member_id, product_id, sum(worth) AS missed FROM late GROUP BY ALL)
    USING (member_id, product_id)
