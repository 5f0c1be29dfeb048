-- The deals whose ten minutes have passed without an outcome.
WITH placed AS (FROM {{timed_events}} WHERE season_id IS NOT NULL AND game_id IS NOT NULL)
SELECT * FROM (
    SELECT event_id, season_id, game_id, user_id, timestamp_utc AS dealt_at,
           timestamp_utc + INTERVAL 600 SECONDS AS deadline_at
    FROM placed WHERE message_type_id = 0
) d
WHERE deadline_at < (SELECT max(timestamp_utc) FROM placed)
  AND NOT EXISTS (
      FROM placed o
      WHERE o.message_type_id BETWEEN 2 AND 6 AND o.timestamp_utc BETWEEN dealt_at AND deadline_at
        AND o.season_id = d.season_id AND o.game_id = d.game_id AND o.user_id = d.user_id
  )
