-- How long after its event each receipt came.
SELECT DISTINCT receipt_id, date_diff('second', timestamp_utc, received_at) AS lag_s,
       lag_s < 0 AS clock_ahead
FROM incoming_events
