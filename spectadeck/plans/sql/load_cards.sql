-- The card catalogue as loaded from the stage.
SELECT * EXCLUDE (file_path, line_no)
FROM {{faultless_card_lines}}
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY file_path, line_no) = 1
