-- One row per delivered row and required value that it lacks.
SELECT table_name, unnest(missing) AS column_name, receipt_id, received_at, event_id
FROM (
    SELECT DISTINCT 'incoming_events' AS table_name, receipt_id, received_at, event_id,
           if(event_id IS NULL, ['event_id'], []) || if(user_id IS NULL, ['user_id'], []) AS missing
    FROM incoming_events
    UNION ALL
    SELECT 'incoming_hands', NULL, received_at, event_id,
           if(card_position IS NULL, ['card_position'], []) || if(card_id IS NULL, ['card_id'], [])
           || if(event_id IS NULL, ['event_id'], [])
    FROM incoming_hands
)
