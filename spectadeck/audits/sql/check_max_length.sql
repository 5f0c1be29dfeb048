-- The delivered texts that are longer than their column allows.
SELECT DISTINCT * FROM (
    SELECT receipt_id,
           unnest(['message_type', 'hand_shuffled_card_ids', 'match_end_card_ids', 'reason'])
               AS column_name,
           event_id,
           length(unnest([message_type, hand_shuffled_card_ids, match_end_card_ids, reason]))
               ::INTEGER AS actual_length,
           unnest([19, 40, 20, 12]) AS max_length
    FROM incoming_events
)
WHERE actual_length > max_length
