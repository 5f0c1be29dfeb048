-- Each card's stale names, and how often it was dealt and misdealt.
SELECT card_id,
       EXISTS (
           FROM games g WHERE g.game_id = c.game_id AND g.name IS DISTINCT FROM c.game_name
       ) AS stale_game_name,
       EXISTS (
           FROM game_seasons s
           WHERE s.season_id = c.season_id AND s.game_id = c.game_id
             AND s.name IS DISTINCT FROM c.season_name
       ) AS stale_season_name,
       (SELECT count(DISTINCT event_id) FROM card_hands h WHERE h.card_id = c.card_id)
           AS times_dealt,
       (
           SELECT count(DISTINCT event_id) FROM card_hands h JOIN viewer_events e USING (event_id)
           WHERE h.card_id = c.card_id AND (e.game_id != c.game_id OR e.season_id != c.season_id)
       ) AS times_misdealt
FROM cards c
