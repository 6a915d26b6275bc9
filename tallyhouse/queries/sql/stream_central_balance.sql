-- Each member's latest entry that has a time and a new balance.
SELECT member_id, entry_id, added_at, new_balance AS central_balance
FROM account_log
WHERE added_at IS NOT NULL AND new_balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY added_at DESC, entry_id DESC) = 1
