-- Sessions, viewers and seconds watched per game and UTC day.
SELECT game_id, DATE '1970-01-01' + day_no::INTEGER AS watch_date, count(*) AS sessions,
       count(DISTINCT user_id) AS viewers,
       sum(least(end_s, (day_no + 1) * 86400) - greatest(start_s, day_no * 86400))::BIGINT
           AS watch_seconds
FROM (
    SELECT *, unnest(generate_series(floor(start_s / 86400)::BIGINT, floor(end_s / 86400)::BIGINT))
                  AS day_no
    FROM {{true_sessions}}
)
GROUP BY game_id, day_no
