-- Each round's number of re-deals, and the id and hands of the last one.
SELECT start_event_id, redeal_count, last_redeal_event_id, hand_shuffled_card_ids AS redealt_hand,
       match_end_card_ids AS redealt_special_hand
FROM {{round_facts}}
LEFT JOIN viewer_events ON event_id = last_redeal_event_id
