-- Each event's round and its role there.
SELECT event_id, start_event_id,
       CASE WHEN start_event_id IS NULL THEN 'outside'
            WHEN event_id = start_event_id THEN 'start'
            WHEN event_id = end_event_id THEN 'end'
            WHEN e.message_type_id = 0 THEN 'redeal'
            WHEN e.message_type_id = 1 THEN 'selection'
            ELSE 'other' END AS event_role
FROM viewer_events e
LEFT JOIN {{round_events}} USING (event_id)
