-- Each marker with the next strictly later one.
WITH markers AS {{session_markers}}
SELECT m.user_id, m.game_id, m.season_id, m.marker_at, m.gap_s, later.marker_at AS next_marker_at
FROM markers m
ASOF LEFT JOIN markers later
  ON m.user_id = later.user_id AND m.game_id = later.game_id AND m.season_id = later.season_id
 AND m.marker_at < later.marker_at
