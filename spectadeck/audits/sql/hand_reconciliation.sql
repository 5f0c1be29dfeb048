-- The hand entries that only the deal's lists, or only the hands table, have.
WITH lists AS (
    SELECT event_id, unnest([false, true]) AS match_end_card,
           string_split(unnest([hand_shuffled_card_ids, match_end_card_ids]), ',') AS items
    FROM viewer_events WHERE message_type_id = 0
),
listed AS (
    SELECT event_id, card_position, try_cast(item AS BIGINT) AS card_id, match_end_card
    FROM (
        SELECT *, generate_subscripts(items, 1) AS card_position, trim(unnest(items), ' ') AS item
        FROM lists
    )
    WHERE regexp_full_match(item, '[0-9]{1,18}')
),
held AS (SELECT event_id, card_position, card_id, match_end_card FROM card_hands)
SELECT *, 'list' AS found_in FROM (FROM listed EXCEPT FROM held)
UNION ALL
SELECT *, 'table' FROM (FROM held EXCEPT FROM listed)
