-- The cards that events name but the catalogue lacks.
SELECT column_name, card_id, count(*) AS event_count, count(DISTINCT user_id) AS viewers,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen
FROM viewer_events
UNPIVOT (card_id FOR column_name IN (selected_card_id, failed_card_id, succeeded_card_id))
WHERE card_id NOT IN (SELECT card_id FROM cards)
GROUP BY column_name, card_id
