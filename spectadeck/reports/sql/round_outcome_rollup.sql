-- Rounds by game, season and outcome, with subtotals and a grand total.
SELECT (3 - grouping(game_id) - grouping(season_id) - grouping(outcome))::INTEGER AS group_level,
       game_id, season_id, outcome, count(*) AS rounds, count(DISTINCT user_id) AS viewers,
       avg(duration_s) AS avg_duration_s, avg(redeal_count) AS avg_redeals
FROM {{round_facts}}
GROUP BY ROLLUP (game_id, season_id, outcome)
HAVING count(*) > 0
