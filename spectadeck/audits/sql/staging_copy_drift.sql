-- The rounds whose rows differ between before and after the delivery.
WITH stale AS MATERIALIZED {{prediction_rounds}},
fresh AS MATERIALIZED {{refresh_rounds}},
counts AS (
    SELECT DISTINCT end_event_id,
           (SELECT count(*) FROM stale WHERE stale.end_event_id = d.end_event_id) AS copy_rows,
           (SELECT count(*) FROM fresh WHERE fresh.end_event_id = d.end_event_id) AS current_rows
    FROM ((FROM stale EXCEPT ALL FROM fresh) UNION ALL (FROM fresh EXCEPT ALL FROM stale)) d
)
SELECT end_event_id,
       CASE WHEN copy_rows = 0 THEN 'missing' WHEN current_rows = 0 THEN 'obsolete'
            ELSE 'changed' END AS drift,
       copy_rows, current_rows
FROM counts
