-- Each timed success with the viewer's season total after it.
SELECT event_id, season_id, game_id, user_id, row_number() OVER in_order AS win_no,
       coalesce(active_card_id_succeeded_points, 0)::BIGINT AS points,
       (sum(points) OVER in_order)::BIGINT AS total_points
FROM {{timed_events}}
WHERE message_type_id = 2
WINDOW in_order AS (PARTITION BY season_id, game_id, user_id ORDER BY timestamp_utc, event_id)
