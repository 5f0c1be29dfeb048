-- A plain search of the events and hands after a delivery, a file load and a purge.
WITH delivered AS MATERIALIZED (SELECT * EXCLUDE (change_kind) FROM {{merge_incoming_events}}),
loaded AS MATERIALIZED (
    FROM delivered UNION ALL FROM {{load_events}} ANTI JOIN delivered USING (event_id)
),
hands AS MATERIALIZED (
    FROM (FROM card_hands UNION ALL FROM {{append_incoming_hands}})
    WHERE card_id IN (SELECT card_id FROM cards WHERE card_type = 'photo_finish')
),
gone AS (FROM game_seasons WHERE name = 'warmup'),
events_then AS (
    SELECT 'delivery' AS phase, * FROM delivered
    UNION ALL SELECT 'load', * FROM loaded
    UNION ALL SELECT 'purge', * FROM loaded ANTI JOIN gone USING (season_id, game_id)
),
hands_then AS (
    SELECT unnest(['delivery', 'load']) AS phase, * FROM hands
    UNION ALL
    SELECT 'purge', *
    FROM hands
    WHERE card_id NOT IN (SELECT card_id FROM cards SEMI JOIN gone USING (season_id, game_id))
      AND event_id NOT IN (SELECT event_id FROM loaded SEMI JOIN gone USING (season_id, game_id))
)
SELECT phase, 'card_id' AS lookup_column, event_id, card_position, card_id,
       NULL::BIGINT AS user_id, NULL::TIMESTAMPTZ AS timestamp_utc
FROM hands_then
UNION ALL
SELECT phase, 'message_type', event_id, NULL, NULL, user_id, timestamp_utc
FROM events_then WHERE message_type = 'card_voided'
UNION ALL
SELECT phase, 'reason', event_id, NULL, NULL, user_id, timestamp_utc
FROM events_then WHERE reason = 'disconnect'
