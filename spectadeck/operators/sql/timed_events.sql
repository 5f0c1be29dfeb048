-- The events that have a time, with that time in whole epoch seconds and as a UTC date.
SELECT *,
       floor(epoch(timestamp_utc))::BIGINT AS epoch_s,
       DATE '1970-01-01' + floor(epoch(timestamp_utc) / 86400)::INTEGER AS utc_date
FROM viewer_events
WHERE timestamp_utc IS NOT NULL
