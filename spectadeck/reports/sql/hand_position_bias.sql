-- How often the card in each slot is picked, by hand size.
SELECT hand_size, match_end_card, card_position, count(*) AS offered,
       count(*) FILTER (is_picked) AS picked, picked / offered AS pick_rate
FROM {{round_offers}}
GROUP BY hand_size, match_end_card, card_position
