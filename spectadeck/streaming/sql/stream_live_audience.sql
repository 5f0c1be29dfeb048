-- Each game's audience in 30-minute windows that start every five minutes.
SELECT game_id, to_timestamp((floor(epoch_s / 300) - back) * 300) AS window_start,
       count(DISTINCT user_id) AS viewers, count(*) AS event_count,
       count(*) FILTER (message_type_id = 1) AS selections
FROM (SELECT *, unnest(range(6)) AS back FROM {{timed_events}})
GROUP BY game_id, window_start
