-- The event log, unchanged.
SELECT * FROM viewer_events
