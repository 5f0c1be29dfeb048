-- The sessions that run past a UTC midnight, with the seconds that they give to each day.
SELECT user_id, game_id, season_id, session_start,
       DATE '1970-01-01' + floor(live_s / 86400)::INTEGER AS watch_date,
       count(*) FILTER (live_s < end_s) AS watch_seconds
FROM (
    SELECT *, unnest(generate_series(start_s, end_s)) AS live_s FROM {{true_sessions}}
    WHERE floor(start_s / 86400) < floor(end_s / 86400)
)
GROUP BY ALL
