-- The combinations of type, label and reason in use.
SELECT DISTINCT message_type_id, message_type, reason FROM viewer_events
