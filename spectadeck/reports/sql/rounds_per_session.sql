-- Each session with the rounds that started in it.
SELECT s.season_id, s.game_id, s.user_id, session_start, session_end,
       count(start_event_id) AS rounds,
       count(*) FILTER (outcome_type = 2) AS won_rounds,
       coalesce(sum(redeal_count), 0)::BIGINT AS redeals,
       count(*) FILTER (round_end > session_end) AS spilled_rounds
FROM {{true_sessions}} s
LEFT JOIN {{round_facts}} r
  ON r.season_id = s.season_id AND r.game_id = s.game_id AND r.user_id = s.user_id
 AND round_start BETWEEN session_start AND session_end
GROUP BY ALL
