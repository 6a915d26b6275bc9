-- The sum of each member's positive carried balances.
SELECT member_id, sum(closing)::DECIMAL(28, 4) AS wallet_total
FROM carried_balances WHERE closing > 0 GROUP BY member_id
