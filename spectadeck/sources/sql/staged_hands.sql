-- The first staged line of each complete hand key, whether or not its parents exist.
SELECT *
FROM {{staged_hand_lines}}
WHERE card_position IS NOT NULL AND card_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY card_position, card_id, event_id ORDER BY file_path, line_no
) = 1
