-- The faults of two sets of seeds, and the rows stored of each.
WITH seeds AS (
    SELECT 'given' AS seed_set, 'games' AS table_name, 0 AS season_id, game_id, name FROM games
    UNION ALL SELECT 'given', 'game_seasons', season_id, game_id, name FROM game_seasons
    UNION ALL SELECT DISTINCT 'catalogue', 'games', 0, game_id, game_name FROM cards
    UNION ALL
    SELECT DISTINCT 'catalogue', 'game_seasons', season_id, game_id, season_name FROM cards
),
judged AS (
    SELECT *, season_id IS NULL OR game_id IS NULL AS lacks_key,
           count(*) OVER (PARTITION BY seed_set, table_name, season_id, game_id) AS copies,
           bool_or(table_name = 'games') OVER (PARTITION BY seed_set, game_id) AS has_game
    FROM seeds
),
counted AS (
    SELECT seed_set, table_name, count(copies) AS offered_rows,
           count(*) FILTER (lacks_key) AS null_keys,
           count(*) FILTER (NOT lacks_key AND copies > 1) AS repeated_keys,
           count(*) FILTER (length(name) > if(table_name = 'games', 16, 13)) AS long_names,
           count(game_id) FILTER (NOT has_game) AS unknown_games
    FROM (VALUES ('given', 'games'), ('given', 'game_seasons'),
                 ('catalogue', 'games'), ('catalogue', 'game_seasons')) tried(seed_set, table_name)
    LEFT JOIN judged USING (seed_set, table_name)
    GROUP BY seed_set, table_name
)
SELECT *, if(sum(null_keys + repeated_keys + long_names + unknown_games)
                 OVER (PARTITION BY seed_set) = 0, offered_rows, 0) AS stored_rows
FROM counted
