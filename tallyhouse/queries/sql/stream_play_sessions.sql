-- A session starts with each bet placed more than 30 minutes after the wallet's previous one.
-- uses: wallet_bets
SELECT member_id, product_id, min(bet_time) AS first_bet_time, max(bet_time) AS last_bet_time,
       max(payout_time) AS settled_at, count(*) AS bet_count,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS net_total
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY member_id, product_id ORDER BY bet_time) AS session_no
    FROM (
        SELECT *, bet_time - INTERVAL 30 MINUTE
                  > lag(bet_time) OVER (PARTITION BY member_id, product_id ORDER BY bet_time) AS starts
        FROM wallet_bets WHERE bet_time IS NOT NULL
    )
)
GROUP BY member_id, product_id, session_no
