-- The sets of cards in at least five hands and one hand in a thousand, by listing all subsets.
WITH RECURSIVE held AS (
    SELECT event_id, card_id,
           count(*) OVER (PARTITION BY card_id) / count(DISTINCT event_id) OVER () AS card_share,
           count(DISTINCT event_id) OVER () AS all_hands
    FROM (SELECT DISTINCT event_id, card_id FROM card_hands)
),
subsets AS (
    SELECT event_id, [card_id] AS members, card_share AS expected_share, all_hands FROM held
    UNION ALL
    SELECT event_id, list_append(members, card_id), expected_share * card_share, held.all_hands
    FROM subsets JOIN held USING (event_id)
    WHERE card_id > members[-1]
)
SELECT array_to_string(members, ',') AS card_ids, len(members)::INTEGER AS set_size,
       count(*) AS hands, count(*) / all_hands / min(expected_share) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members, all_hands
HAVING count(*) >= 5 AND count(*) * 1000 >= all_hands
