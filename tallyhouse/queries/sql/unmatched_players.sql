-- The player names of no member, with the member of the tidied name.
SELECT player_name, count(*) AS bet_count, coalesce(sum(stake), 0)::DECIMAL(28, 4) AS stake_total,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS net_total, min(member_id) AS suggested_member_id
FROM bets LEFT JOIN members ON member_name = lower(trim(player_name, ' '))
WHERE player_name IS NOT NULL AND player_name NOT IN (SELECT member_name FROM members)
GROUP BY player_name
