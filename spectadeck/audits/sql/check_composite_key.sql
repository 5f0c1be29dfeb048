-- The delivered hand keys that are incomplete, repeated or stored already.
SELECT * FROM (
    SELECT i.card_position, i.card_id, i.event_id, count(*) AS row_count,
           i.card_position IS NULL OR i.card_id IS NULL OR i.event_id IS NULL AS has_null,
           count(h.event_id) > 0 AS already_stored
    FROM incoming_hands i
    LEFT JOIN card_hands h USING (card_position, card_id, event_id)
    GROUP BY i.card_position, i.card_id, i.event_id
)
WHERE has_null OR row_count > 1 OR already_stored
