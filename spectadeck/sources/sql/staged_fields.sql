-- Every field of the well-formed records: its text, and its value if it is of its column's type.
WITH layout(target_table, names, types) AS (
    VALUES
    ('cards',
     ['card_id', 'game_id', 'game_name', 'season_id', 'season_name', 'card_index', 'card_level',
      'card_type', 'match_end_card'],
     ['bigint', 'bigint', 'text', 'bigint', 'text', 'int', 'int', 'text', 'boolean']),
    ('viewer_events',
     ['event_id', 'user_id', 'message_type', 'message_type_id', 'timestamp_utc',
      'hand_shuffled_card_ids', 'match_end_card_ids', 'selected_card_id', 'failed_card_id',
      'reason', 'active_card_failed_card_id_points', 'succeeded_card_id',
      'active_card_id_succeeded_points', 'season_id', 'game_id'],
     ['bigint', 'bigint', 'text', 'int', 'timestamp', 'text', 'text', 'bigint', 'bigint', 'text',
      'int', 'bigint', 'int', 'bigint', 'bigint']),
    ('card_hands',
     ['card_position', 'card_id', 'event_id', 'match_end_card'],
     ['bigint', 'bigint', 'bigint', 'boolean'])
),
fields AS (
    SELECT target_table, file_path, line_no,
           unnest(names) AS column_name, unnest(types) AS column_type, unnest(texts) AS raw_value
    FROM {{staged_records}} JOIN layout USING (target_table)
    WHERE texts IS NOT NULL
),
split AS (
    SELECT *, regexp_extract(
                  raw_value,
                  '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                  || '(?:Z|([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))?$',
                  ['clock', 'zone']) AS written
    FROM fields
),
typed AS (
    SELECT * EXCLUDE (written),
           CASE WHEN NOT regexp_full_match(raw_value, '-?[0-9]+(\.0)?') THEN NULL
                WHEN column_type = 'bigint' THEN try_cast(raw_value AS BIGINT)
                WHEN column_type = 'int' THEN try_cast(raw_value AS INTEGER) END AS number,
           CASE WHEN column_type != 'boolean' THEN NULL
                WHEN lower(raw_value) IN ('true', 'yes', '1') THEN true
                WHEN lower(raw_value) IN ('false', 'no', '0') THEN false END AS flag,
           CASE WHEN column_type = 'timestamp' AND written.clock >= '0001'
                THEN try_cast(written.clock || coalesce(nullif(written.zone, ''), '+00:00')
                              AS TIMESTAMPTZ) END AS instant
    FROM split
)
SELECT *, column_type != 'text' AND raw_value IS NOT NULL
          AND number IS NULL AND flag IS NULL AND instant IS NULL AS is_mistyped
FROM typed
