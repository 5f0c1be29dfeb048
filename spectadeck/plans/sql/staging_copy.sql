-- The rounds table, unchanged.
SELECT * FROM {{prediction_rounds}}
