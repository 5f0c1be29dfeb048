-- The event log under plain column names.
SELECT * RENAME (
    message_type AS label, message_type_id AS event_type, timestamp_utc AS event_time,
    hand_shuffled_card_ids AS hand, match_end_card_ids AS special_hand,
    active_card_failed_card_id_points AS points_missed,
    active_card_id_succeeded_points AS points_won
)
FROM viewer_events
