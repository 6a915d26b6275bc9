-- The bets paid since the start of the rebuild period.
SELECT * FROM bets WHERE payout_time >= TIMESTAMP '2020-02-15'
