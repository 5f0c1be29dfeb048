-- How often rounds are won, per game and number of re-deals.
SELECT game_id, redeal_count, count(*) AS rounds, count(first_selection_at) AS with_selection,
       count(*) FILTER (outcome_type = 2) AS won_rounds,
       count(*) FILTER (outcome_type = 3) AS lost_rounds,
       won_rounds / nullif(won_rounds + lost_rounds, 0) AS success_rate
FROM {{round_facts}}
GROUP BY game_id, redeal_count
