-- Per source and day, the rows loaded after the next morning's run and after the one following.
SELECT source_table, activity_date, count(*) AS row_count,
       count(*) FILTER (loaded_at >= activity_date + INTERVAL 30 HOUR) AS missed_daily,
       count(*) FILTER (loaded_at >= activity_date + INTERVAL 54 HOUR) AS missed_rerun,
       coalesce(sum(abs(amount)) FILTER (loaded_at >= activity_date + INTERVAL 54 HOUR), 0)::DECIMAL(28, 4)
           AS missed_amount,
       max(loaded_at) AS complete_at
FROM (
    SELECT 'account_log' AS source_table, added_at::DATE AS activity_date, amount, loaded_at FROM account_log
    UNION ALL
    SELECT 'bets', payout_time::DATE, net_amount, loaded_at FROM bets
    UNION ALL
    SELECT 'daily_summary', summary_date, house_revenue, loaded_at FROM daily_summary
)
WHERE activity_date IS NOT NULL
GROUP BY source_table, activity_date
