-- One row per round, with its duration and outcome.
SELECT user_id, game_id, season_id, start_event_id, end_event_id, duration_s, outcome
FROM {{round_spans}}
