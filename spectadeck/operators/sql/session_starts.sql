-- The start that each marker gives its session, and whether no later marker ends it.
SELECT user_id, game_id, season_id, marker_at,
       if(gap_s IS NULL AND next_marker_at IS NULL, NULL,
          marker_at + to_seconds(coalesce(gap_s, 0))) AS session_start,
       next_marker_at IS NULL AS is_open
FROM {{paired_markers}}
