-- Each round's times, duration, outcome and opening hands.
SELECT DISTINCT start_event_id, round_start, round_end, duration_s, outcome, first_hand,
       first_special_hand
FROM {{prediction_rounds}}
