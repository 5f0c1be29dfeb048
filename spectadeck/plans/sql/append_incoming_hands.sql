-- The hand rows that the delivery adds.
SELECT card_position, card_id, event_id, match_end_card
FROM incoming_hands
ANTI JOIN card_hands USING (card_position, card_id, event_id)
WHERE card_position IS NOT NULL
  AND card_id IN (SELECT card_id FROM cards)
  AND event_id IN (
      SELECT event_id FROM viewer_events
      UNION SELECT event_id FROM {{checked_receipts}} WHERE fault IS NULL
  )
QUALIFY row_number() OVER (
    PARTITION BY card_position, card_id, event_id
    ORDER BY received_at, match_end_card DESC NULLS LAST
) = 1
