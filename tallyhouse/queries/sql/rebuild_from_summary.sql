-- Each starting wallet plus whole days of movements, from its capture day until the cutoff.
-- uses: starting_wallets, wallet_movements
SELECT w.member_id, w.product_id, captured_at::DATE AS capture_date, balance AS opening,
       coalesce(sum(worth), 0)::DECIMAL(28, 4) AS change_total,
       (balance + coalesce(sum(worth), 0))::DECIMAL(28, 4) AS closing,
       (balance + coalesce(sum(worth_by_bet), 0))::DECIMAL(28, 4) AS closing_by_bet
FROM starting_wallets w
LEFT JOIN wallet_movements m
  ON m.member_id = w.member_id AND m.product_id = w.product_id
 AND activity_date >= captured_at::DATE AND activity_date < DATE '2020-03-07'
GROUP BY w.member_id, w.product_id, captured_at, balance
