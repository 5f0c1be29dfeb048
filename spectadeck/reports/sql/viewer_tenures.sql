-- The seconds from each viewer's first event to their last.
SELECT user_id, date_diff('second', min(timestamp_utc), max(timestamp_utc)) AS tenure_s
FROM viewer_events
GROUP BY user_id
