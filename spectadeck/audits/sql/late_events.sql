-- The events timed before one of the same key with a smaller id.
SELECT event_id, user_id, max(timestamp_utc) OVER recorded_earlier AS latest_before,
       max(epoch_s) OVER recorded_earlier - epoch_s AS late_by_s
FROM {{timed_events}}
WINDOW recorded_earlier AS (
    PARTITION BY season_id, game_id, user_id ORDER BY event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY latest_before > timestamp_utc
