-- The events loaded from the stage, with their files.
SELECT * FROM {{staged_events}}
