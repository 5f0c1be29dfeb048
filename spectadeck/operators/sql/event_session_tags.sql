-- Each event's session and its place in it.
SELECT event_id, session_no, session_start, event_no
FROM viewer_events
LEFT JOIN (
    SELECT event_id, session_no,
           min(timestamp_utc) OVER in_session AS session_start,
           row_number() OVER in_session AS event_no
    FROM {{session_events}}
    WINDOW in_session AS (
        PARTITION BY season_id, game_id, user_id, session_no ORDER BY timestamp_utc, event_id
    )
) USING (event_id)
