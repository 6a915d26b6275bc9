-- Per wallet, the bets open at its capture and the bets placed since.
-- uses: attribute_bets
SELECT member_id, product_id,
       count(*) FILTER (straddles) AS straddle_count,
       coalesce(sum(coalesce(stake, 0) + coalesce(net_amount, 0)) FILTER (straddles), 0)::DECIMAL(28, 4)
           AS straddle_change,
       count(*) FILTER (later) AS later_count,
       coalesce(sum(net_amount) FILTER (later), 0)::DECIMAL(28, 4) AS later_change
FROM (
    SELECT *, bet_time <= captured_at AND captured_at <= payout_time AS straddles,
           bet_time >= captured_at AS later
    FROM attribute_bets
)
WHERE straddles OR later
GROUP BY member_id, product_id
