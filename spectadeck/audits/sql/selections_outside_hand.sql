-- The selections of a card that the viewer's latest deal did not hold.
SELECT * FROM (
    SELECT *, CASE WHEN deal_event_id IS NULL THEN 'no_deal'
                   WHEN deal_event_id NOT IN (SELECT event_id FROM card_hands) THEN 'no_hand'
                   WHEN NOT EXISTS (
                       FROM card_hands h
                       WHERE h.event_id = deal_event_id AND h.card_id = selected_card_id
                   ) THEN 'not_in_hand' END AS problem
    FROM (
        SELECT s.event_id, s.user_id, s.selected_card_id, (
                   SELECT max({'at': d.timestamp_utc, 'id': d.event_id}).id FROM viewer_events d
                   WHERE d.message_type_id = 0 AND d.timestamp_utc <= s.timestamp_utc
                     AND d.season_id = s.season_id AND d.game_id = s.game_id
                     AND d.user_id = s.user_id
               ) AS deal_event_id
        FROM {{timed_events}} s
        WHERE s.message_type_id = 1 AND s.selected_card_id IS NOT NULL
          AND s.season_id IS NOT NULL AND s.game_id IS NOT NULL
    )
)
WHERE problem IS NOT NULL
