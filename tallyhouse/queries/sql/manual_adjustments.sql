-- The adjustments made by staff.
SELECT entry_id, member_id, member_name, added_at, amount, old_balance, new_balance,
       CASE WHEN amount > 0 THEN 'deposit' WHEN amount < 0 THEN 'withdrawal' ELSE 'none' END AS counted_as
FROM account_log LEFT JOIN members USING (member_id)
WHERE entry_type = 'Payment-Adjustment' AND added_at >= TIMESTAMP '2020-02-01'
