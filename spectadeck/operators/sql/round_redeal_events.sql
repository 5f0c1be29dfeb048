-- Each round with every deal within its bounds but the opening one.
SELECT start_event_id, event_id, timestamp_utc
FROM {{round_ends}}
LEFT JOIN (FROM {{round_events}} WHERE message_type_id = 0 AND event_id != start_event_id)
USING (start_event_id)
