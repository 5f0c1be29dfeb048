-- The sessions with deals that no outcome of the same session settles.
SELECT season_id, game_id, user_id, session_start, count(*) AS open_deals,
       first(event_id ORDER BY timestamp_utc, event_id) AS first_open_id,
       min(timestamp_utc) AS first_open_at,
       (max(selected_at) >= min(timestamp_utc)) IS TRUE AS had_selection
FROM (
    SELECT *, min(timestamp_utc) OVER in_session AS session_start,
           max(timestamp_utc) FILTER (message_type_id = 1) OVER in_session AS selected_at,
           max(timestamp_utc) FILTER (message_type_id BETWEEN 2 AND 6) OVER in_session AS settled_at
    FROM {{session_events}}
    WINDOW in_session AS (PARTITION BY season_id, game_id, user_id, session_no)
)
WHERE message_type_id = 0 AND (settled_at >= timestamp_utc) IS NOT TRUE
GROUP BY season_id, game_id, user_id, session_start
