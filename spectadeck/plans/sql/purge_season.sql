-- Each table's rows before and after the warmup season is deleted.
WITH gone_seasons AS (FROM game_seasons WHERE name = 'warmup'),
gone_cards AS (FROM cards SEMI JOIN gone_seasons USING (season_id, game_id)),
gone_events AS (FROM viewer_events SEMI JOIN gone_seasons USING (season_id, game_id)),
gone_hands AS (
    FROM card_hands
    WHERE card_id IN (SELECT card_id FROM gone_cards)
       OR event_id IN (SELECT event_id FROM gone_events)
),
counts(table_name, rows_before, deleted_rows) AS (
    SELECT 'game_seasons', count(*), (SELECT count(*) FROM gone_seasons) FROM game_seasons
    UNION ALL
    SELECT 'cards', count(*), (SELECT count(*) FROM gone_cards) FROM cards
    UNION ALL
    SELECT 'viewer_events', count(*), (SELECT count(*) FROM gone_events) FROM viewer_events
    UNION ALL
    SELECT 'card_hands', count(*), (SELECT count(*) FROM gone_hands) FROM card_hands
)
SELECT *, rows_before - deleted_rows AS rows_after FROM counts
