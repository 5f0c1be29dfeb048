-- The viewers with 30 events or more in the minute up to one of their events.
SELECT user_id, max(burst) AS peak_events,
       first(timestamp_utc ORDER BY burst DESC, timestamp_utc) AS peak_at, count(*) AS burst_events
FROM (
    SELECT *, count(*) OVER (
                  PARTITION BY user_id ORDER BY epoch_us(timestamp_utc)
                  RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
              ) AS burst
    FROM {{timed_events}}
)
WHERE burst >= 30
GROUP BY user_id
