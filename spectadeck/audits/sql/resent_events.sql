-- The timed events that repeat an earlier one in everything but the id.
SELECT * FROM (
    SELECT unnest(ids) AS event_id, user_id, message_type_id,
           list_min(ids) AS original_event_id, len(ids) AS copies
    FROM (SELECT * EXCLUDE (event_id), list(event_id) AS ids FROM {{timed_events}} GROUP BY ALL)
)
WHERE event_id != original_event_id
