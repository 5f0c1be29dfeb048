-- Every staged line, with its folder and the table that its path assigns it to.
SELECT 'log' AS folder, *,
       CASE WHEN starts_with(file_path, 'viewer_events') THEN 'viewer_events'
            WHEN starts_with(file_path, 'card_hands') THEN 'card_hands' END AS target_table
FROM stage_log_lines
UNION ALL
SELECT 'cards', *, CASE WHEN starts_with(file_path, 'cards_export') THEN 'cards' END
FROM stage_card_lines
