-- Negative days belong to one spell when the same number of sound days precedes them.
-- uses: backfill_balances
SELECT member_id, product_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*)::INTEGER AS day_count, min(closing) AS lowest_closing,
       max(snapshot_date) = DATE '2020-03-16' AS still_open
FROM (
    SELECT *, count(*) FILTER (closing >= 0) OVER (PARTITION BY member_id, product_id ORDER BY snapshot_date)
        AS sound_days
    FROM backfill_balances
)
WHERE closing < 0
GROUP BY member_id, product_id, sound_days
