-- How many viewers of each weekly cohort were active in each later week.
WITH weeks AS (
    SELECT game_id, user_id, date_trunc('week', utc_date)::DATE AS monday,
           min(monday) OVER (PARTITION BY game_id, user_id) AS cohort_week
    FROM {{timed_events}} WHERE game_id IS NOT NULL
),
counts AS (
    SELECT game_id, cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_no,
           count(DISTINCT user_id) AS viewers
    FROM weeks GROUP BY ALL
)
SELECT c.*, origin.viewers AS cohort_size, c.viewers / origin.viewers AS retention
FROM counts c
JOIN counts origin USING (game_id, cohort_week)
WHERE origin.week_no = 0
