-- The viewers shared by each pair of game seasons.
WITH members AS (
    SELECT game_id, season_id, user_id, count(*) OVER (PARTITION BY game_id, season_id) AS viewers
    FROM viewer_events WHERE game_id IS NOT NULL AND season_id IS NOT NULL
    GROUP BY game_id, season_id, user_id
)
SELECT a.game_id AS game_id_a, a.season_id AS season_id_a,
       b.game_id AS game_id_b, b.season_id AS season_id_b,
       a.viewers AS viewers_a, b.viewers AS viewers_b, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM members a
JOIN members b USING (user_id)
WHERE (a.game_id, a.season_id) < (b.game_id, b.season_id)
GROUP BY a.game_id, a.season_id, b.game_id, b.season_id, a.viewers, b.viewers
