-- Each deal receipt with the distinct cards received within ten minutes of it.
SELECT d.receipt_id, d.event_id,
       count(DISTINCT (h.card_position, h.card_id)) FILTER (h.card_id IS NOT NULL) AS hand_cards,
       max(h.received_at) AS last_card_at
FROM incoming_events d
LEFT JOIN (FROM incoming_hands WHERE card_position IS NOT NULL AND card_id IS NOT NULL) h
  ON h.event_id = d.event_id AND abs(epoch_us(h.received_at) - epoch_us(d.received_at)) <= 600000000
WHERE d.message_type_id = 0 AND d.event_id IS NOT NULL
GROUP BY d.receipt_id, d.event_id
