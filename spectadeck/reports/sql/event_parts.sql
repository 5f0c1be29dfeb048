-- The part that each event's type plays in the game.
SELECT event_id, message_type_id,
       CASE WHEN message_type_id = 0 THEN 'deal' WHEN message_type_id = 1 THEN 'selection'
            WHEN message_type_id BETWEEN 2 AND 6 THEN 'outcome' ELSE 'other' END AS part
FROM viewer_events
