-- The number of hand rows of each deal.
SELECT event_id, count(card_id) AS hand_size
FROM viewer_events LEFT JOIN card_hands USING (event_id)
WHERE message_type_id = 0
GROUP BY event_id
