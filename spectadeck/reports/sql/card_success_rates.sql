-- How often each card came true and what it paid.
SELECT card_id, card_type, card_level,
       count(*) FILTER (won) AS successes, count(*) FILTER (NOT won) AS failures,
       coalesce(sum(points) FILTER (won), 0)::BIGINT AS points_won,
       coalesce(sum(points) FILTER (NOT won), 0)::BIGINT AS points_missed,
       avg(won::INTEGER) AS success_rate
FROM cards
FULL JOIN (
    SELECT succeeded_card_id AS card_id, true AS won, active_card_id_succeeded_points AS points
    FROM viewer_events WHERE message_type_id = 2
    UNION ALL
    SELECT failed_card_id, false, active_card_failed_card_id_points
    FROM viewer_events WHERE message_type_id = 3
) USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY ALL
