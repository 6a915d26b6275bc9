-- The first daily snapshot, with the wallets that have a newer reading rebuilt from it.
-- uses: roll_forward_day, wallet_bets, classify_transfers
WITH per_id AS (
    SELECT *
    FROM wallet_snapshot
    WHERE captured_at >= TIMESTAMP '2020-02-20' AND captured_at < TIMESTAMP '2020-03-10'
    QUALIFY row_number() OVER (
        PARTITION BY wallet_id
        ORDER BY updated_at NULLS LAST, balance NULLS LAST, captured_at, member_id, product_id
    ) = 1
), readings AS (
    SELECT member_id, product_id, captured_at AS read_at, balance
    FROM per_id LEFT JOIN product_rules USING (product_id)
    WHERE balance IS NOT NULL AND shares_with IS NULL
    QUALIFY row_number() OVER (PARTITION BY member_id, product_id ORDER BY captured_at DESC, wallet_id DESC) = 1
), period_bets AS (
    SELECT * FROM readings JOIN wallet_bets USING (member_id, product_id)
    WHERE payout_time >= TIMESTAMP '2020-02-15' AND payout_time < TIMESTAMP '2020-03-10'
), rebuilt AS (
    SELECT member_id, product_id, read_at, sum(amount) AS rebuilt
    FROM (
        SELECT member_id, product_id, read_at, balance AS amount FROM readings
        UNION ALL
        SELECT member_id, product_id, read_at, coalesce(stake, 0) + coalesce(net_amount, 0)
        FROM period_bets WHERE read_at BETWEEN bet_time AND payout_time
        UNION ALL
        SELECT member_id, product_id, read_at, net_amount FROM period_bets WHERE bet_time >= read_at
        UNION ALL
        SELECT member_id, product_id, read_at, wallet_change
        FROM readings JOIN classify_transfers USING (member_id, product_id)
        WHERE added_at >= read_at AND added_at < TIMESTAMP '2020-03-10'
    )
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN snapshot_date IS NULL THEN 'opened'
        WHEN read_at > coalesce(captured_at, '-infinity') THEN 'reread'
        ELSE 'carried'
    END AS status, if(status = 'carried', closing, rebuilt) AS restated
    FROM roll_forward_day FULL JOIN rebuilt USING (member_id, product_id)
)
SELECT DATE '2020-03-10' AS snapshot_date, member_id, product_id, status,
       if(status = 'carried', captured_at, read_at) AS captured_at, closing AS daily_closing,
       (restated - coalesce(closing, 0))::DECIMAL(28, 4) AS adjustment, restated::DECIMAL(28, 4) AS closing
FROM judged
