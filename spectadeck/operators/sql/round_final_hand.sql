-- The hands with which each round was played out.
SELECT DISTINCT start_event_id, final_hand, final_special_hand FROM {{prediction_rounds}}
