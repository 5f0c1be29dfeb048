-- The corrected sessions of the whole log.
SELECT * FROM {{viewing_sessions_corrected}}
