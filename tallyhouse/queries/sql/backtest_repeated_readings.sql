-- Each reading that follows another of its wallet, against the bets and transfers between the two.
-- uses: classify_transfers, wallet_bets
WITH readings AS (
    SELECT * FROM wallet_snapshot WHERE captured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY wallet_id
        ORDER BY updated_at NULLS LAST, balance NULLS LAST, captured_at, member_id, product_id
    ) = 1
), pairs AS (
    SELECT *, lag(wallet_id) OVER in_order AS previous_wallet_id, lag(captured_at) OVER in_order AS since,
           lag(balance) OVER in_order AS previous_balance
    FROM readings
    WHERE product_id NOT IN (SELECT product_id FROM product_rules WHERE shares_with IS NOT NULL)
    WINDOW in_order AS (PARTITION BY member_id, product_id ORDER BY captured_at, wallet_id)
), all_bets AS (
    SELECT member_id, product_id, bet_time, payout_time, stake, net_amount FROM wallet_bets
    UNION ALL
    SELECT member_id, product_id, bet_time + INTERVAL 8 HOUR, payout_time + INTERVAL 8 HOUR, stake, 0
    FROM sport_feed JOIN members ON lower(player_name) = member_name JOIN product_rules ON takes_refunds
    WHERE is_settled AND net_amount = 0
), changes AS (
    SELECT *,
           (SELECT coalesce(sum(wallet_change), 0) FROM classify_transfers t
            WHERE t.member_id = p.member_id AND t.product_id = p.product_id
              AND since <= added_at AND added_at < captured_at) AS moved,
           (SELECT coalesce(sum(coalesce(stake, 0) + coalesce(net_amount, 0)), 0) FROM all_bets b
            WHERE b.member_id = p.member_id AND b.product_id = p.product_id
              AND since <= payout_time AND payout_time < captured_at)
           - (SELECT coalesce(sum(stake), 0) FROM all_bets b
              WHERE b.member_id = p.member_id AND b.product_id = p.product_id
                AND since < bet_time AND bet_time <= captured_at) AS played
    FROM pairs p WHERE since IS NOT NULL
)
SELECT wallet_id, member_id, product_id, captured_at, balance, previous_wallet_id,
       moved::DECIMAL(28, 4) AS transfer_change, played::DECIMAL(28, 4) AS bet_change,
       (balance - previous_balance - moved - played)::DECIMAL(28, 4) AS error
FROM changes
