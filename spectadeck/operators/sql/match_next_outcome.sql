-- Every deal with the smallest-id outcome timed at or after it.
SELECT deal.event_id, settling.event_id AS end_event_id, settling.message_type AS outcome,
       settling.epoch_s - floor(epoch(deal.timestamp_utc))::BIGINT AS wait_s
FROM (
    SELECT d.event_id, d.timestamp_utc, (
               SELECT min(o.event_id) FROM viewer_events o
               WHERE o.message_type_id BETWEEN 2 AND 6 AND o.timestamp_utc >= d.timestamp_utc
                 AND o.season_id = d.season_id AND o.game_id = d.game_id AND o.user_id = d.user_id
           ) AS outcome_id
    FROM viewer_events d
    WHERE d.message_type_id = 0
) deal
LEFT JOIN {{timed_events}} settling ON settling.event_id = deal.outcome_id
