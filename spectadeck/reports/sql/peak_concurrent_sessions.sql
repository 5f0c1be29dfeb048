-- The second of each game and day in which the most sessions were live.
SELECT game_id, DATE '1970-01-01' + floor(live_s / 86400)::INTEGER AS watch_date,
       count(*) AS peak_sessions, to_timestamp(live_s) AS peak_at
FROM (SELECT game_id, unnest(generate_series(start_s, end_s)) AS live_s FROM {{true_sessions}})
GROUP BY game_id, live_s
QUALIFY row_number() OVER (PARTITION BY game_id, watch_date ORDER BY count(*) DESC, live_s) = 1
