-- Each carried wallet plus all its bets and transfers since the snapshot.
-- uses: wallet_bets, classify_transfers
SELECT member_id, product_id, (coalesce(closing, 0) + coalesce(sum(change), 0))::DECIMAL(28, 4) AS balance,
       count(event_at) AS event_count, max(event_at) AS last_event_at
FROM carried_balances
LEFT JOIN (
    SELECT member_id, product_id, payout_time AS event_at, net_amount AS change
    FROM wallet_bets WHERE payout_time >= TIMESTAMP '2020-03-09'
    UNION ALL
    SELECT member_id, product_id, added_at, wallet_change
    FROM classify_transfers WHERE added_at >= TIMESTAMP '2020-03-09'
) USING (member_id, product_id)
GROUP BY member_id, product_id, closing
