-- The seconds from each distinct key, time and type to the key's next strictly later time.
SELECT DISTINCT e.season_id, e.game_id, e.user_id, e.timestamp_utc, e.message_type_id,
       later.epoch_s - floor(epoch(e.timestamp_utc))::BIGINT AS gap_s
FROM viewer_events e
ASOF LEFT JOIN {{timed_events}} later
  ON e.season_id = later.season_id AND e.game_id = later.game_id AND e.user_id = later.user_id
 AND e.timestamp_utc < later.timestamp_utc
