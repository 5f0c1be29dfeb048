-- Every event with the number and smallest id of those not before it that have a higher type.
SELECT event_id, coalesce(found, 0) AS higher_events, lowest AS first_higher_id
FROM viewer_events
LEFT JOIN (
    SELECT e.event_id, count(*) AS found, min(higher.event_id) AS lowest
    FROM viewer_events e
    JOIN viewer_events higher USING (season_id, game_id, user_id)
    WHERE higher.message_type_id > e.message_type_id AND higher.timestamp_utc >= e.timestamp_utc
    GROUP BY e.event_id
) USING (event_id)
