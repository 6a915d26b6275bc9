-- A rebuild to the date of the first daily snapshot, compared with that snapshot.
-- uses: starting_wallets, wallet_bets, roll_forward_day
WITH wallets AS (
    SELECT member_id, product_id, captured_at, balance FROM starting_wallets WHERE NOT seeded
    UNION ALL
    SELECT member_id, unnest((SELECT list(product_id) FROM own_wallet_products)), TIMESTAMP '2020-02-15', 0
    FROM members
    WHERE reg_date >= DATE '2020-02-15' AND reg_date < DATE '2020-03-10'
      AND member_id NOT IN (SELECT member_id FROM extract_wallet_snapshot)
), paid AS (
    SELECT * FROM wallets JOIN wallet_bets USING (member_id, product_id)
    WHERE payout_time >= TIMESTAMP '2020-02-15' AND payout_time < TIMESTAMP '2020-03-10'
), changes AS (
    SELECT member_id, product_id, coalesce(stake, 0) + coalesce(net_amount, 0) AS change
    FROM paid WHERE bet_time <= captured_at AND captured_at <= payout_time
    UNION ALL
    SELECT member_id, product_id, net_amount FROM paid WHERE bet_time >= captured_at
    UNION ALL
    SELECT member_id, product_id, wallet_change
    FROM wallets JOIN classify_transfers USING (member_id, product_id)
    WHERE added_at >= captured_at AND added_at < TIMESTAMP '2020-03-10'
), rebuilt AS (
    SELECT member_id, product_id, (balance + coalesce(sum(change), 0))::DECIMAL(28, 4) AS closing
    FROM wallets LEFT JOIN changes USING (member_id, product_id)
    GROUP BY member_id, product_id, balance
)
SELECT member_id, product_id,
       CASE WHEN d.member_id IS NULL THEN 'only_rebuilt' WHEN r.member_id IS NULL THEN 'only_daily'
            ELSE 'differs' END AS status,
       r.closing AS rebuilt_closing, d.closing AS daily_closing, (d.closing - r.closing)::DECIMAL(28, 4) AS drift
FROM rebuilt r FULL JOIN roll_forward_day d USING (member_id, product_id)
WHERE r.closing IS NULL OR d.closing IS NULL OR r.closing != d.closing
