-- The best known time of each receipt's event.
SELECT DISTINCT receipt_id, event_id, coalesce(timestamp_utc, received_at) AS best_time
FROM incoming_events
