-- Each day's bets and transfers of each wallet, from the stored opening to the stored closing.
-- uses: backfill_balances, wallet_bets
WITH events AS (
    SELECT member_id, product_id, 'bet' AS kind, bet_id AS event_id, payout_time AS event_time,
           net_amount AS amount, stake, bet_time
    FROM wallet_bets
    UNION ALL
    SELECT member_id, product_id, 'transfer', entry_id, added_at, wallet_change, NULL, NULL
    FROM classify_transfers
), numbered AS (
    SELECT e.*, opening, closing, event_time::DATE AS activity_date,
           coalesce(amount, 0) + coalesce(CASE WHEN bet_time <= captured_at THEN stake END, 0) AS change,
           row_number() OVER (
               PARTITION BY snapshot_date, e.member_id, e.product_id ORDER BY event_time, kind, event_id, change
           ) AS step_no
    FROM events e JOIN backfill_balances b
      ON b.member_id = e.member_id AND b.product_id = e.product_id AND snapshot_date - 1 = event_time::DATE
)
SELECT activity_date, member_id, product_id, step_no, kind, event_id, event_time,
       change::DECIMAL(28, 4) AS effect,
       (sum(change) OVER (wallet_day ORDER BY step_no))::DECIMAL(28, 4) AS running_change,
       (opening + running_change)::DECIMAL(28, 4) AS implied_balance,
       (closing - opening - sum(change) OVER wallet_day)::DECIMAL(28, 4) AS day_difference
FROM numbered
WINDOW wallet_day AS (PARTITION BY activity_date, member_id, product_id)
