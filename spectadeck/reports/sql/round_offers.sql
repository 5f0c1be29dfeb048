-- The hand rows of each round's final deal, and whether the round selected their card.
SELECT h.*, list_contains(selected_cards, card_id) IS TRUE AS is_picked,
       count(*) OVER (PARTITION BY event_id) AS hand_size
FROM {{round_facts}}
JOIN card_hands h ON h.event_id = final_deal_id
