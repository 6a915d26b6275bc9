-- Each member's central balance at every midnight.
-- uses: nearest_central_offers
SELECT balance_date, member_id, central_opening FROM nearest_central_offers
