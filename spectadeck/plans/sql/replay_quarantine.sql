-- Each line that a first load rejects, and whether it loads once missing seasons are registered.
WITH all_seasons AS MATERIALIZED (
    SELECT season_id, game_id FROM game_seasons
    UNION
    SELECT season_id, game_id
    FROM {{checked_event_lines}} SEMI JOIN games USING (game_id)
    WHERE fault = 'unknown_season'
),
parents AS MATERIALIZED (
    FROM (
        SELECT *, false AS released FROM {{faultless_parent_lines}}
        UNION ALL
        SELECT *, true
        FROM (WITH game_seasons AS (FROM all_seasons) FROM {{faultless_parent_lines}})
    )
    QUALIFY row_number() OVER (
        PARTITION BY target_table, id ORDER BY released, file_path, line_no
    ) = 1
),
stored AS (
    SELECT target_table, file_path, line_no, released FROM parents
    UNION ALL
    SELECT 'card_hands', h.file_path, h.line_no, c.released OR e.released
    FROM {{staged_hands}} h
    JOIN parents c ON c.target_table = 'cards' AND c.id = h.card_id
    JOIN parents e ON e.target_table = 'viewer_events' AND e.id = h.event_id
)
SELECT target_table, file_path, line_no, released IS NOT NULL AS released
FROM {{staged_lines}} LEFT JOIN stored USING (target_table, file_path, line_no)
WHERE target_table IS NOT NULL AND line_no > 1 AND stored.released IS NOT FALSE
