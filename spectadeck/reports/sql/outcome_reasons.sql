-- Why rounds end, per game and week.
SELECT game_id, date_trunc('week', utc_date)::DATE AS week_start,
       nullif(translate(trim(reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz'), '') AS reason,
       count(*) FILTER (message_type_id = 2) AS type_2,
       count(*) FILTER (message_type_id = 3) AS type_3,
       count(*) FILTER (message_type_id = 4) AS type_4,
       count(*) FILTER (message_type_id = 5) AS type_5,
       count(*) FILTER (message_type_id = 6) AS type_6,
       count(DISTINCT user_id) AS viewers
FROM {{timed_events}}
WHERE message_type_id BETWEEN 2 AND 6
GROUP BY ALL
