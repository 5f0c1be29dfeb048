-- Each round with the time of its last re-deal.
SELECT start_event_id, last_redeal_event_id, timestamp_utc AS redealt_at
FROM {{round_facts}}
LEFT JOIN viewer_events ON event_id = last_redeal_event_id
