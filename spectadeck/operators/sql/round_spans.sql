-- One row per round, with its first and last event.
WITH timed AS {{timed_events}}
SELECT opening.user_id, opening.game_id, opening.season_id, start_event_id, end_event_id,
       opening.timestamp_utc AS round_start, closing.timestamp_utc AS round_end,
       closing.epoch_s - opening.epoch_s AS duration_s,
       closing.message_type AS outcome, closing.message_type_id AS outcome_type
FROM (
    SELECT end_event_id, min(event_id) AS start_event_id FROM {{match_next_outcome}}
    GROUP BY end_event_id
)
JOIN timed opening ON opening.event_id = start_event_id
JOIN timed closing ON closing.event_id = end_event_id
