-- Each member's entries at the least distance from the start of the report day.
SELECT *, offered_balance IS NOT DISTINCT FROM min(offered_balance) OVER (PARTITION BY member_id) AS was_used
FROM (
    SELECT entry_id, member_id, added_at,
           CASE WHEN added_at < TIMESTAMP '2020-03-09' THEN new_balance ELSE old_balance END AS offered_balance
    FROM (SELECT DISTINCT * FROM account_log WHERE added_at >= TIMESTAMP '2020-02-01')
    QUALIFY rank() OVER (
        PARTITION BY member_id ORDER BY abs(epoch_us(added_at) - epoch_us(TIMESTAMP '2020-03-09'))
    ) = 1
)
