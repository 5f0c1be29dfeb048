-- Each open session with the number and the last time of the events after its start.
SELECT user_id, game_id, season_id, session_start,
       count(*) FILTER (timestamp_utc > session_start) AS later_events,
       max(timestamp_utc) FILTER (timestamp_utc > session_start) AS last_event_at
FROM {{open_sessions}}
LEFT JOIN viewer_events USING (user_id, game_id, season_id)
GROUP BY ALL
