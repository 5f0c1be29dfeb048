-- One summary row per viewer.
WITH visits AS {{true_sessions}}, played AS {{round_spans}}
SELECT user_id, count(*) AS event_count,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen,
       count(DISTINCT floor(epoch(timestamp_utc) / 86400)) AS active_days,
       (SELECT count(*) FROM visits s WHERE s.user_id = e.user_id) AS sessions,
       (SELECT coalesce(sum(duration_s), 0)::BIGINT FROM visits s WHERE s.user_id = e.user_id)
           AS watch_seconds,
       (SELECT count(*) FROM played r WHERE r.user_id = e.user_id) AS rounds,
       coalesce(sum(active_card_id_succeeded_points) FILTER (message_type_id = 2), 0)::BIGINT
           AS points,
       (
           SELECT game_id FROM viewer_events g WHERE g.user_id = e.user_id AND game_id IS NOT NULL
           GROUP BY game_id ORDER BY count(*) DESC, game_id LIMIT 1
       ) AS main_game_id
FROM viewer_events e
GROUP BY user_id
