-- Each wallet's transfers since its capture, numbered and summed in time order.
-- uses: transfers_since_capture
SELECT *, (sum(effect) OVER (PARTITION BY member_id, product_id ORDER BY step_no))::DECIMAL(28, 4)
           AS running_change
FROM (
    SELECT member_id, product_id,
           row_number() OVER (PARTITION BY member_id, product_id ORDER BY added_at, entry_id) AS step_no,
           entry_id, added_at, direction, coalesce(wallet_change, 0)::DECIMAL(28, 4) AS effect
    FROM transfers_since_capture
)
