-- The delivered event ids that are null, repeated or stored already.
SELECT event_id, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT (user_id, message_type, message_type_id, timestamp_utc,
                       hand_shuffled_card_ids, match_end_card_ids, selected_card_id,
                       failed_card_id, reason, active_card_failed_card_id_points,
                       succeeded_card_id, active_card_id_succeeded_points, season_id,
                       game_id)) AS versions,
       EXISTS (FROM viewer_events e WHERE e.event_id = r.event_id) AS already_stored
FROM incoming_events r
GROUP BY event_id
HAVING event_id IS NULL OR receipts > 1 OR event_id IN (SELECT event_id FROM viewer_events)
