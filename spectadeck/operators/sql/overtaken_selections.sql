-- Each round and selection, with whether a re-deal of the round is timed after it.
SELECT user_id, start_event_id, redeal_count, s.event_id AS selection_event_id,
       EXISTS (
           FROM {{round_redeal_events}} redeal
           WHERE redeal.start_event_id = s.start_event_id AND redeal.timestamp_utc > s.timestamp_utc
       ) AS is_overtaken
FROM {{round_selection_events}} s
JOIN {{round_facts}} USING (start_event_id)
