-- Each viewer's seconds in sessions, gross and with each second counted once.
SELECT *, gross_seconds - net_seconds AS overlap_seconds
FROM (
    SELECT user_id, count(*) AS sessions, sum(duration_s)::BIGINT AS gross_seconds,
           list_unique(flatten(list(range(start_s, end_s))))::BIGINT AS net_seconds
    FROM {{true_sessions}}
    GROUP BY user_id
)
