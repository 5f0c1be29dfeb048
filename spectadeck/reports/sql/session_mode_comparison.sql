-- The published sessions against the corrected ones, per season and game.
WITH published AS {{viewing_sessions}},
corrected AS (SELECT * EXCLUDE (event_count) FROM {{viewing_sessions_corrected}})
SELECT season_id, game_id,
       count(*) FILTER (kind = 'published') AS published_rows,
       count(*) FILTER (session_start IS NULL) AS null_rows,
       coalesce(sum(duration_s) FILTER (kind = 'published'), 0)::BIGINT AS published_seconds,
       count(*) FILTER (kind = 'corrected') AS corrected_rows,
       coalesce(sum(duration_s) FILTER (kind = 'corrected'), 0)::BIGINT AS corrected_seconds,
       count(*) FILTER (kind = 'both') AS agreeing_rows
FROM (
    SELECT 'published' AS kind, * FROM published
    UNION ALL SELECT 'corrected', * FROM corrected
    UNION ALL SELECT 'both', * FROM (FROM published INTERSECT FROM corrected)
)
GROUP BY season_id, game_id
