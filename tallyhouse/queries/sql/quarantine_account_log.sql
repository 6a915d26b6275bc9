-- Each ledger entry with its first fault and the number of its copies.
SELECT entry_id, member_id, added_at, amount,
       CASE WHEN added_at IS NULL THEN 'no_time'
            WHEN coalesce(replace(entry_type, ' ', ''), '') = '' THEN 'no_label'
            WHEN amount IS NULL OR old_balance IS NULL OR new_balance IS NULL THEN 'no_money'
            WHEN old_balance::DECIMAL(28, 4) + amount != new_balance THEN 'unbalanced'
            ELSE 'ok' END AS status,
       count(*) AS copies
FROM account_log
GROUP BY ALL
