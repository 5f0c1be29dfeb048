-- The five events that were recorded first.
SELECT * FROM viewer_events ORDER BY event_id LIMIT 5
