-- Replays, invalid receipts and late events per hour of receipt.
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       sum(copies)::BIGINT AS row_count, count(*) AS receipts, row_count - receipts AS replays,
       count(fault) AS invalid_receipts, count(*) FILTER (lag_s >= 1800) AS late_receipts,
       max(lag_s) AS max_lag_s
FROM (
    SELECT *, (floor(epoch(received_at)) - floor(epoch(timestamp_utc)))::BIGINT AS lag_s
    FROM {{checked_receipts}}
)
JOIN (SELECT receipt_id, count(*) AS copies FROM incoming_events GROUP BY ALL) USING (receipt_id)
GROUP BY hour_start
