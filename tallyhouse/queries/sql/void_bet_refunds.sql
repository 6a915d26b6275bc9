-- Per wallet, the stakes of void sports bets that were open at its capture.
-- uses: starting_wallets
SELECT member_id, product_id, count(*) AS bet_count, coalesce(sum(stake), 0)::DECIMAL(28, 4) AS refund
FROM sport_feed
JOIN members ON lower(player_name) = member_name
JOIN starting_wallets USING (member_id)
JOIN product_rules USING (product_id)
WHERE takes_refunds AND is_settled AND net_amount = 0
  AND bet_time BETWEEN TIMESTAMP '2020-02-15' AND TIMESTAMP '2020-03-07'
  AND bet_time + INTERVAL 8 HOUR <= captured_at AND captured_at < payout_time + INTERVAL 8 HOUR
GROUP BY member_id, product_id
