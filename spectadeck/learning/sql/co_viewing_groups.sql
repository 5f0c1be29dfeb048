-- Each viewer with the smallest viewer that chains of shared outcome instants lead to.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id, b.user_id AS neighbour
    FROM viewer_events a JOIN viewer_events b USING (game_id, timestamp_utc)
    WHERE a.message_type_id BETWEEN 2 AND 6 AND b.message_type_id BETWEEN 2 AND 6
),
reached(origin, user_id) AS (
    SELECT DISTINCT user_id, user_id FROM viewer_events
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (user_id) WHERE neighbour > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
