-- The cash entries of every hour that starts on a quarter.
-- uses: cash_entries
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS entry_count,
       coalesce(sum(amount) FILTER (kind = 'deposit'), 0)::DECIMAL(28, 4) AS deposit,
       coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0)::DECIMAL(28, 4) AS withdrawal,
       coalesce(sum(amount) FILTER (kind = 'bonus'), 0)::DECIMAL(28, 4) AS bonus
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, added_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM cash_entries
)
GROUP BY window_start
