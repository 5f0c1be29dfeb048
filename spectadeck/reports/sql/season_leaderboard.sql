-- The viewers ranked 100 or better by points in each season.
SELECT season_id, game_id, user_id,
       coalesce(sum(active_card_id_succeeded_points), 0)::BIGINT AS points, count(*) AS successes,
       rank() OVER (PARTITION BY season_id, game_id ORDER BY points DESC) AS points_rank
FROM viewer_events
WHERE message_type_id = 2 AND season_id IS NOT NULL AND game_id IS NOT NULL
GROUP BY season_id, game_id, user_id
QUALIFY points_rank <= 100
