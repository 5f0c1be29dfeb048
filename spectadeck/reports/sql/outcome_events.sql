-- The events that can settle a round.
SELECT * FROM viewer_events WHERE message_type_id BETWEEN 2 AND 6
