-- The wallets that the daily step pushed below zero, worst first.
-- uses: roll_forward_day
SELECT member_id, product_id, wallet_key, opening, change_total, closing,
       row_number() OVER (ORDER BY closing, member_id, product_id) AS worst_rank
FROM roll_forward_day
WHERE opening >= 0 AND closing < 0
