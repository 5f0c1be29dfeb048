-- What each table holds per season and game after a rebuild from the stage.
WITH viewer_events AS MATERIALIZED {{load_events}}
SELECT season_id, game_id,
       count(*) FILTER (kind = 'event') AS event_rows,
       count(*) FILTER (kind = 'hand') AS hand_rows,
       count(*) FILTER (kind = 'session') AS session_rows,
       coalesce(sum(duration_s) FILTER (kind = 'session'), 0)::BIGINT AS session_seconds,
       count(*) FILTER (kind = 'round') AS round_rows,
       coalesce(sum(duration_s) FILTER (kind = 'round'), 0)::BIGINT AS round_seconds,
       count(*) FILTER (kind = 'round') AS staging_rows
FROM (
    SELECT 'event' AS kind, season_id, game_id, NULL AS duration_s FROM viewer_events
    UNION ALL
    SELECT 'hand', season_id, game_id, NULL FROM {{load_hands}} JOIN viewer_events USING (event_id)
    UNION ALL SELECT 'session', season_id, game_id, duration_s FROM {{viewing_sessions}}
    UNION ALL SELECT 'round', season_id, game_id, duration_s FROM {{prediction_rounds}}
)
GROUP BY season_id, game_id
