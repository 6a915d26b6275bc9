-- Each newly negative wallet with its day's summary, transfers, bets and ledger gaps.
-- uses: newly_negative_wallets, wallet_bets, ledger_gaps
SELECT member_id, product_id, opening, closing, game_change AS summary_change,
       (inflow + outflow)::DECIMAL(28, 4) AS transfer_change,
       coalesce(bets_paid, 0) AS bet_count, coalesce(net, 0)::DECIMAL(28, 4) AS bet_change,
       coalesce(gaps, 0) AS gap_count, coalesce(missing, 0)::DECIMAL(28, 4) AS gap_amount
FROM newly_negative_wallets
JOIN (SELECT * FROM daily_wallet_deltas WHERE activity_date = DATE '2020-03-09') USING (member_id, product_id)
LEFT JOIN (
    SELECT member_id, product_id, count(*) AS bets_paid, sum(net_amount) AS net
    FROM wallet_bets WHERE payout_time::DATE = DATE '2020-03-09' GROUP BY ALL
) USING (member_id, product_id)
LEFT JOIN (
    SELECT member_id, count(*) AS gaps, sum(missing_amount) AS missing
    FROM ledger_gaps WHERE added_at >= TIMESTAMP '2020-03-09' GROUP BY ALL
) USING (member_id)
