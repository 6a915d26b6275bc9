-- Per wallet, the bets placed by its capture and paid from the cutoff on.
-- uses: wallet_bets, starting_wallets
SELECT member_id, product_id, count(*) AS bet_count, coalesce(sum(stake), 0)::DECIMAL(28, 4) AS stake_total,
       max(payout_time)::DATE + 1 AS safe_cutoff
FROM wallet_bets JOIN starting_wallets USING (member_id, product_id)
WHERE payout_time >= TIMESTAMP '2020-03-07' AND bet_time <= captured_at
GROUP BY member_id, product_id
