-- The deals whose list of regular cards is empty.
SELECT * FROM viewer_events WHERE message_type_id = 0 AND hand_shuffled_card_ids = ''
