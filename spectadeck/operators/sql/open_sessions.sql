-- The published sessions that no marker ends.
SELECT * EXCLUDE (is_open) FROM {{assembled_sessions}} WHERE is_open
