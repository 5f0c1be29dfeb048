-- Each round with every selection within its bounds.
SELECT start_event_id, event_id, timestamp_utc
FROM {{round_ends}}
LEFT JOIN (FROM {{round_events}} WHERE message_type_id = 1) USING (start_event_id)
