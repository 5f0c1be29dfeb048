-- The hand rows, unchanged.
SELECT * FROM card_hands
