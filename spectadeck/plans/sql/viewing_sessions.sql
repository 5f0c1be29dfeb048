-- The published sessions: one opening row per viewer key, and one row per break.
WITH breaks AS {{inactivity_breaks}},
viewers AS (
    SELECT season_id, game_id, user_id,
           min(timestamp_utc) AS first_at, max(timestamp_utc) AS last_at
    FROM viewer_events GROUP BY ALL
),
bounds AS (
    SELECT season_id, game_id, user_id,
           min(first_at) FILTER (break_at > first_at) AS session_start,
           min(break_at) FILTER (break_at > first_at) AS session_end,
           NULL::BIGINT AS pause_s
    FROM viewers LEFT JOIN breaks USING (season_id, game_id, user_id)
    GROUP BY season_id, game_id, user_id
    UNION ALL
    SELECT season_id, game_id, user_id, resume_at,
           coalesce(lead(break_at) OVER in_order, greatest(resume_at, last_at)),
           if(lead(break_at) OVER in_order IS NULL, NULL, gap_s)
    FROM breaks JOIN viewers USING (season_id, game_id, user_id)
    WINDOW in_order AS (PARTITION BY season_id, game_id, user_id ORDER BY break_at)
)
SELECT * EXCLUDE (pause_s),
       coalesce(pause_s, floor(epoch(session_end)) - floor(epoch(session_start)))::BIGINT
           AS duration_s
FROM bounds
