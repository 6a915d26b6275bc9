-- Each withdrawal joined to the latest deposit before it and to the bets paid in between.
-- uses: cash_entries
WITH paired AS (
    SELECT w.entry_id, w.member_id, w.added_at, w.amount, d.entry_id AS deposit_entry_id,
           d.amount AS deposit_amount, coalesce(d.added_at, TIMESTAMP '-infinity') AS since
    FROM cash_entries w
    LEFT JOIN cash_entries d ON d.kind = 'deposit' AND d.member_id = w.member_id AND d.added_at <= w.added_at
    WHERE w.kind = 'withdrawal'
    QUALIFY row_number() OVER (PARTITION BY w.entry_id ORDER BY d.added_at DESC, d.entry_id DESC) = 1
)
SELECT entry_id, member_id, added_at, amount, deposit_entry_id, deposit_amount, count(bet_id) AS bet_count,
       coalesce(sum(stake), 0)::DECIMAL(28, 4) AS stake_total,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS net_total
FROM paired
LEFT JOIN members USING (member_id)
LEFT JOIN bets ON player_name = member_name AND payout_time >= since AND payout_time < added_at
GROUP BY ALL
