-- For each table and check, the number of failing rows.
-- uses: build_game_map
WITH counts AS (
    SELECT 'bets' AS table_name, count(*) AS total_rows, MAP {
        'unknown_player': count(*) - count(member_id),
        'unmapped_game': count(*) - count(product_id),
        'bad_times': count(*) FILTER (bet_time IS NULL OR payout_time IS NULL OR payout_time < bet_time),
        'null_money': count(*) FILTER (stake IS NULL OR net_amount IS NULL),
        'repeated_id': count(*) - count(DISTINCT bet_id)
    } AS failures
    FROM bets LEFT JOIN members ON player_name = member_name LEFT JOIN build_game_map USING (game_type)
    UNION ALL
    SELECT 'account_log', count(*), MAP {
        'unknown_member': count(*) - count(member_name),
        'null_time': count(*) - count(added_at),
        'repeated_id': count(*) - count(DISTINCT entry_id)
    }
    FROM account_log LEFT JOIN members USING (member_id)
    UNION ALL
    SELECT 'wallet_snapshot', count(*), MAP {
        'unknown_product': count(*) - count(product_name),
        'repeated_id': count(*) - count(DISTINCT wallet_id)
    }
    FROM wallet_snapshot LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT 'daily_summary', count(*), MAP {
        'unknown_member': count(*) - count(member_name),
        'unmapped_game': count(*) - count(product_id)
    }
    FROM daily_summary LEFT JOIN members USING (member_id) LEFT JOIN build_game_map USING (game_type)
)
SELECT table_name, unnest(map_keys(failures)) AS check_name, unnest(map_values(failures)) AS failed_rows,
       total_rows
FROM counts
