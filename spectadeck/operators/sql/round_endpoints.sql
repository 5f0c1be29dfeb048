-- The label of each round's first event, and the reason and points of its last.
SELECT start_event_id, end_event_id, opening.message_type AS opening_label, closing.reason,
       if(outcome_type = 2, coalesce(closing.active_card_id_succeeded_points, 0), 0)::BIGINT
           AS points
FROM {{round_spans}}
JOIN viewer_events opening ON opening.event_id = start_event_id
JOIN viewer_events closing ON closing.event_id = end_event_id
