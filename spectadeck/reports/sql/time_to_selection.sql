-- The median and 90th percentile of the wait for a round's first selection.
SELECT season_id, game_id, rounds, n AS with_selection,
       waits[(n + 1) // 2] AS median_s, waits[(9 * n + 9) // 10] AS p90_s
FROM (
    SELECT season_id, game_id, count(*) AS rounds, count(wait_s) AS n,
           list(wait_s ORDER BY wait_s NULLS LAST) AS waits
    FROM (
        SELECT *, (floor(epoch(first_selection_at)) - floor(epoch(round_start)))::BIGINT AS wait_s
        FROM {{round_facts}}
    )
    GROUP BY season_id, game_id
)
