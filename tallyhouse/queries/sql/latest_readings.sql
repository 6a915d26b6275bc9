-- The latest corrected reading of each wallet.
-- uses: extract_wallet_snapshot
SELECT *
FROM extract_wallet_snapshot
QUALIFY row_number() OVER (PARTITION BY member_id, product_id ORDER BY captured_at DESC, wallet_id DESC) = 1
