-- The void bets of the rebuild period; a slice's number is the number of slices begun by then.
SELECT len([
           edge FOR edge IN [DATE '2020-02-15', DATE '2020-02-18', DATE '2020-02-21', DATE '2020-02-24',
                             DATE '2020-02-28', DATE '2020-03-02', DATE '2020-03-06'] IF edge <= bet_time
       ])::INTEGER AS slice_no,
       * EXCLUDE (is_settled)
FROM sport_feed
WHERE is_settled AND net_amount = 0 AND bet_time BETWEEN TIMESTAMP '2020-02-15' AND TIMESTAMP '2020-03-07'
