-- Each member's cash entries per day, by kind.
-- uses: cash_entries
SELECT added_at::DATE AS activity_date, member_id,
       coalesce(sum(amount) FILTER (kind = 'deposit'), 0)::DECIMAL(28, 4) AS deposit,
       coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0)::DECIMAL(28, 4) AS withdrawal,
       coalesce(sum(amount) FILTER (kind = 'bonus'), 0)::DECIMAL(28, 4) AS bonus,
       (deposit + withdrawal)::DECIMAL(28, 4) AS net_deposit
FROM cash_entries
GROUP BY activity_date, member_id
