-- The rounds of the merged log.
WITH merged AS MATERIALIZED {{merge_incoming_events}}
SELECT * FROM (WITH viewer_events AS (FROM merged) FROM {{prediction_rounds}})
