-- Every event with the number and the first of its key's strictly later events.
SELECT e.event_id, count(later.event_id) AS later_events,
       min({'at': later.timestamp_utc, 'id': later.event_id}).id AS next_event_id,
       min(later.timestamp_utc) AS next_at
FROM viewer_events e
LEFT JOIN viewer_events later
  ON later.season_id = e.season_id AND later.game_id = e.game_id AND later.user_id = e.user_id
 AND later.timestamp_utc > e.timestamp_utc
GROUP BY e.event_id
