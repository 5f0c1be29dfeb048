-- Each card of the stored catalogue or the staged edition, after the edition is applied.
WITH edition AS MATERIALIZED {{load_cards}},
retired AS (FROM cards ANTI JOIN edition USING (card_id)),
synced AS (
    SELECT *, 'unchanged' AS change_kind FROM (FROM edition INTERSECT FROM cards)
    UNION ALL BY NAME
    SELECT *, if(card_id IN (SELECT card_id FROM cards), 'updated', 'inserted') AS change_kind
    FROM (FROM edition EXCEPT FROM cards)
    UNION ALL BY NAME
    SELECT *, 'retained' AS change_kind FROM retired SEMI JOIN card_hands USING (card_id)
    UNION ALL BY NAME
    SELECT card_id, 'deleted' AS change_kind FROM retired ANTI JOIN card_hands USING (card_id)
)
SELECT *, (SELECT count(*) FROM card_hands h WHERE h.card_id = s.card_id) AS hand_rows
FROM synced s
