-- The event log as loaded from the stage.
SELECT * EXCLUDE (file_path) FROM {{staged_events}}
