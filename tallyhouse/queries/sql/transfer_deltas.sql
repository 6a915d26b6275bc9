-- Per wallet, the money moved in and out since its capture.
-- uses: transfers_since_capture
SELECT member_id, product_id, count(*) AS transfer_count,
       coalesce(sum(wallet_change) FILTER (direction = 'in'), 0)::DECIMAL(28, 4) AS inflow,
       coalesce(sum(wallet_change) FILTER (direction = 'out'), 0)::DECIMAL(28, 4) AS outflow,
       (inflow + outflow)::DECIMAL(28, 4) AS net_transfer
FROM transfers_since_capture
GROUP BY member_id, product_id
