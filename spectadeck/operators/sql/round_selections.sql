-- The card of each selection in a round, or one null for a round without any.
SELECT start_event_id, selected_card_id FROM {{prediction_rounds}}
