-- Every time that a card was dealt or selected.
SELECT card_id, event_id, 'dealt' AS appearance, card_position FROM card_hands
UNION ALL
SELECT selected_card_id, event_id, 'selected', NULL FROM viewer_events
WHERE message_type_id = 1 AND selected_card_id IS NOT NULL
