-- The top ten viewers by points for each game and day.
SELECT game_id, play_date,
       row_number() OVER (PARTITION BY game_id, play_date ORDER BY points DESC, user_id)::INTEGER
           AS place,
       name AS game_name, user_id, points
FROM (
    SELECT game_id, utc_date AS play_date, user_id,
           coalesce(sum(active_card_id_succeeded_points), 0)::BIGINT AS points
    FROM {{timed_events}} WHERE message_type_id = 2 AND game_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN games USING (game_id)
QUALIFY place <= 10
