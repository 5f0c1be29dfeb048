-- The rounds of the whole log.
SELECT * FROM {{prediction_rounds}}
