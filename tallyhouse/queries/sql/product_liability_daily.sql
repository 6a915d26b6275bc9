-- The week's snapshots summed per date and product.
-- uses: backfill_balances
SELECT snapshot_date, product_id, count(*) AS wallet_count, count(*) FILTER (change_total != 0) AS active_count,
       count(*) FILTER (closing < 0) AS negative_count,
       sum(greatest(opening, 0))::DECIMAL(28, 4) AS positive_opening,
       sum(greatest(closing, 0))::DECIMAL(28, 4) AS positive_closing,
       sum(least(closing, 0))::DECIMAL(28, 4) AS negative_closing,
       sum(change_total)::DECIMAL(28, 4) AS net_change
FROM backfill_balances
GROUP BY snapshot_date, product_id
