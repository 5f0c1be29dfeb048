-- One row per round, with its re-deals and selections.
SELECT user_id, game_id, season_id, start_event_id, end_event_id, round_start, round_end,
       duration_s, outcome, outcome_type,
       count(redeal_id) AS redeal_count,
       max(redeal_id) AS last_redeal_event_id,
       coalesce(max(redeal_id), min(start_event_id)) AS final_deal_id,
       list(selected_card_id) FILTER (WHERE message_type_id = 1) AS selected_cards,
       min(timestamp_utc) FILTER (WHERE message_type_id = 1) AS first_selection_at
FROM (
    SELECT *, if(message_type_id = 0, nullif(event_id, start_event_id), NULL) AS redeal_id
    FROM {{round_events}}
)
GROUP BY ALL
