-- The first and last event of each round.
SELECT start_event_id, end_event_id FROM {{round_spans}}
