-- Labelled log rows flagged as survey answers (problem name exactly 'survey') or not.
SELECT export_row, transaction_id,
       CASE WHEN problem_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE problem_name END AS problem_name,
       coalesce(problem_name = 'survey', false) AS is_survey
FROM tutor_log
WHERE outcome IS NOT NULL AND outcome NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
