-- For each event, the number and the first of its key's events more than 30 minutes later.
WITH timed AS {{timed_events}}
SELECT e.event_id,
       count(*) AS distant_events,
       min({'at': later.timestamp_utc, 'id': later.event_id}).id AS first_distant_id,
       min(later.timestamp_utc) AS first_distant_at
FROM timed e
JOIN timed later USING (season_id, game_id, user_id)
WHERE later.epoch_s - e.epoch_s > 1800
GROUP BY e.event_id
