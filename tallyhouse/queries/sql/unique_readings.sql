-- The uncorrected readings of the capture period, one per id.
SELECT *
FROM wallet_snapshot
WHERE captured_at BETWEEN TIMESTAMP '2020-02-20' AND TIMESTAMP '2020-03-07'
QUALIFY row_number() OVER (
    PARTITION BY wallet_id
    ORDER BY updated_at NULLS LAST, balance NULLS LAST, captured_at, member_id, product_id
) = 1
