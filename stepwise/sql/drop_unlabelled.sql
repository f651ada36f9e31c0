-- Log rows with a present outcome (not null and not a null token).
SELECT export_row, transaction_id, outcome
FROM tutor_log
WHERE outcome IS NOT NULL AND outcome NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
