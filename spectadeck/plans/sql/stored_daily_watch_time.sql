-- The daily watch time report, unchanged.
SELECT * FROM {{daily_watch_time}}
