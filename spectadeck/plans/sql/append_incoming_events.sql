-- Each receipt's verdict when the delivery is appended.
SELECT receipt_id, event_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN event_id IN (SELECT event_id FROM viewer_events) THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY event_id, fault ORDER BY received_at, receipt_id
            ) > 1 THEN 'repeated_key'
            ELSE 'appended' END AS verdict
FROM {{checked_receipts}}
