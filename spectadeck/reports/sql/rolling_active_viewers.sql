-- New, daily, 7-day and 28-day viewers per game and day.
WITH seen AS (
    SELECT DISTINCT game_id, user_id, utc_date FROM {{timed_events}} WHERE game_id IS NOT NULL
)
SELECT game_id, activity_date,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (utc_date < activity_date)
           AS new_viewers,
       count(DISTINCT user_id) FILTER (utc_date = activity_date) AS viewers_1d,
       count(DISTINCT user_id) FILTER (utc_date > activity_date - 7) AS viewers_7d,
       count(DISTINCT user_id) FILTER (utc_date > activity_date - 28) AS viewers_28d
FROM (SELECT DISTINCT game_id, utc_date AS activity_date FROM seen)
JOIN seen USING (game_id)
WHERE utc_date <= activity_date
GROUP BY game_id, activity_date
