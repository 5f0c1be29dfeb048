-- The hand rows that hold a photo finish card.
SELECT card_position, card_id, event_id, match_end_card
FROM card_hands
WHERE card_id IN (SELECT card_id FROM cards WHERE card_type = 'photo_finish')
