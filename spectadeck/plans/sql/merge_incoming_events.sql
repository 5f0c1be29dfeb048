-- The event log after the delivery is merged in, with what happened to each event.
WITH delivered AS (SELECT * EXCLUDE (receipt_id, received_at) FROM {{latest_receipts}}),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM viewer_events)
SELECT *, if(event_id IN (SELECT event_id FROM viewer_events), 'updated', 'inserted') AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM viewer_events WHERE event_id NOT IN (SELECT event_id FROM changed)
