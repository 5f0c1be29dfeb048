-- Per game and week of first deal: who went on to select, to win, and to return a day later.
WITH timed AS {{timed_events}},
dealt AS (
    SELECT user_id, game_id, min(timestamp_utc) AS dealt_at, min(utc_date) AS dealt_on
    FROM timed WHERE message_type_id = 0 AND game_id IS NOT NULL GROUP BY ALL
),
selected AS (
    SELECT user_id, game_id, min(timestamp_utc) AS selected_at
    FROM timed JOIN dealt USING (user_id, game_id)
    WHERE message_type_id = 1 AND timestamp_utc >= dealt_at GROUP BY ALL
),
won AS (
    SELECT user_id, game_id, min(timestamp_utc) AS won_at
    FROM timed JOIN selected USING (user_id, game_id)
    WHERE message_type_id = 2 AND timestamp_utc >= selected_at GROUP BY ALL
),
came_back AS (
    SELECT user_id, game_id, min(timestamp_utc) AS back_at
    FROM timed JOIN won USING (user_id, game_id)
    WHERE timestamp_utc >= won_at + INTERVAL 24 HOURS GROUP BY ALL
)
SELECT game_id, date_trunc('week', dealt_on)::DATE AS cohort_week, count(*) AS dealt_viewers,
       count(selected_at) AS selecting_viewers, count(won_at) AS winning_viewers,
       count(back_at) AS returning_viewers
FROM dealt
LEFT JOIN selected USING (user_id, game_id)
LEFT JOIN won USING (user_id, game_id)
LEFT JOIN came_back USING (user_id, game_id)
GROUP BY ALL
