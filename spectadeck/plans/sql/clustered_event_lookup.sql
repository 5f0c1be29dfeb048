-- The voided cards and the disconnects.
SELECT 'message_type' AS lookup_column, event_id, user_id, message_type, reason, timestamp_utc
FROM viewer_events WHERE message_type = 'card_voided'
UNION ALL
SELECT 'reason', event_id, user_id, message_type, reason, timestamp_utc
FROM viewer_events WHERE reason = 'disconnect'
