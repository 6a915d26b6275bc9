-- The wallets with more than one raw reading.
SELECT member_id, product_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT wallet_id) AS id_count,
       CASE WHEN id_count > 1 THEN 'several_ids' WHEN distinct_rows > 1 THEN 'changed_row'
            ELSE 'repeated_row' END AS kind,
       min(balance) AS min_balance, max(balance) AS max_balance
FROM (SELECT *, count(*) AS copies FROM wallet_snapshot GROUP BY ALL)
GROUP BY member_id, product_id
HAVING sum(copies) > 1
