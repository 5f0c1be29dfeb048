-- How often each card is picked when it is on offer.
SELECT card_id, count(DISTINCT event_id) AS offered,
       count(DISTINCT event_id) FILTER (is_picked) AS picked, picked / offered AS pick_rate
FROM {{round_offers}}
GROUP BY card_id
