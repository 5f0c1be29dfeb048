-- The latest valid receipt of each event.
SELECT * EXCLUDE (receipt_id, received_at, fault), receipt_id, received_at
FROM {{checked_receipts}}
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, receipt_id DESC) = 1
