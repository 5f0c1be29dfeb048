-- The latest valid version of each delivered event.
SELECT * FROM {{latest_receipts}}
