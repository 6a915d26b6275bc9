-- Each member's central balance at the start of the report day.
-- uses: nearest_central_offers
SELECT member_id, central_opening, distance_micros
FROM nearest_central_offers WHERE balance_date = DATE '2020-03-09'
