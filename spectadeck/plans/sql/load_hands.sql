-- The hand rows as loaded from the stage, after their cards and events.
SELECT * EXCLUDE (file_path, line_no)
FROM {{staged_hands}}
WHERE card_id IN (SELECT card_id FROM {{load_cards}})
  AND event_id IN (SELECT event_id FROM {{load_events}})
