-- The hand rows with the type of their card.
SELECT h.*, c.card_type FROM card_hands h LEFT JOIN cards c ON c.card_id = h.card_id
