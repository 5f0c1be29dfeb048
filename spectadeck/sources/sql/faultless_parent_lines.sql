-- The staged card and event lines that break no rule on their own, with their keys.
SELECT 'cards' AS target_table, card_id AS id, file_path, line_no FROM {{faultless_card_lines}}
UNION ALL
SELECT 'viewer_events', event_id, file_path, line_no
FROM {{checked_event_lines}}
WHERE fault IS NULL
