-- One row per round and selection, or one with a null card for a round without any.
SELECT r.user_id, r.game_id, r.season_id, start_event_id, end_event_id, last_redeal_event_id,
       round_start, round_end, duration_s, redeal_count,
       opening.hand_shuffled_card_ids AS first_hand,
       opening.match_end_card_ids AS first_special_hand,
       kept.hand_shuffled_card_ids AS final_hand,
       kept.match_end_card_ids AS final_special_hand,
       unnest(coalesce(selected_cards, [NULL])) AS selected_card_id,
       outcome
FROM {{round_facts}} r
JOIN viewer_events opening ON opening.event_id = start_event_id
JOIN viewer_events kept ON kept.event_id = final_deal_id
