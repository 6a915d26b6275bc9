-- For each member and midnight of March, the smallest offer of the nearest ledger entries.
SELECT midnight::DATE AS balance_date, member_id,
       CASE WHEN added_at < midnight THEN new_balance ELSE old_balance END AS central_opening,
       abs(epoch_us(added_at) - epoch_us(midnight)) AS distance_micros
FROM (
    SELECT *, unnest(generate_series(TIMESTAMP '2020-03-01', TIMESTAMP '2020-03-16', INTERVAL 1 DAY)) AS midnight
    FROM account_log WHERE added_at >= TIMESTAMP '2020-02-01'
)
QUALIFY row_number() OVER (
    PARTITION BY midnight, member_id ORDER BY distance_micros, central_opening NULLS LAST
) = 1
