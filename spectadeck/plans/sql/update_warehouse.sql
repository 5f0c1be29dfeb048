-- What each table holds per viewer key after the staged log is added to the stored one.
WITH all_events AS MATERIALIZED (
    SELECT *, false AS is_new FROM viewer_events
    UNION ALL
    SELECT *, true FROM {{load_events}} ANTI JOIN viewer_events USING (event_id)
),
all_hands AS (
    SELECT card_position, card_id, event_id FROM card_hands
    UNION
    SELECT card_position, card_id, event_id FROM {{staged_hands}} SEMI JOIN cards USING (card_id)
)
SELECT season_id, game_id, user_id,
       count(*) FILTER (kind = 'event') AS event_rows,
       count(*) FILTER (kind = 'new') AS new_events,
       count(*) FILTER (kind = 'hand') AS hand_rows,
       count(*) FILTER (kind = 'session') AS session_rows,
       coalesce(sum(duration_s) FILTER (kind = 'session'), 0)::BIGINT AS session_seconds,
       count(*) FILTER (kind = 'round') AS round_rows,
       coalesce(sum(duration_s) FILTER (kind = 'round'), 0)::BIGINT AS round_seconds,
       count(*) FILTER (kind = 'view') AS view_rows,
       count(*) FILTER (kind = 'round') AS staging_rows
FROM (
    WITH viewer_events AS (SELECT * EXCLUDE (is_new) FROM all_events)
    SELECT 'event' AS kind, season_id, game_id, user_id, NULL AS duration_s FROM all_events
    UNION ALL SELECT 'new', season_id, game_id, user_id, NULL FROM all_events WHERE is_new
    UNION ALL
    SELECT 'hand', season_id, game_id, user_id, NULL FROM all_hands JOIN all_events USING (event_id)
    UNION ALL SELECT 'session', season_id, game_id, user_id, duration_s FROM {{viewing_sessions}}
    UNION ALL SELECT 'round', season_id, game_id, user_id, duration_s FROM {{prediction_rounds}}
    UNION ALL SELECT 'view', season_id, game_id, user_id, NULL FROM {{round_durations_view}}
)
GROUP BY season_id, game_id, user_id
