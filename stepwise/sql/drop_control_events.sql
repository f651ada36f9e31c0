-- Log rows that are not submit or done button presses; a missing selection stays.
SELECT export_row, transaction_id,
       CASE WHEN selection IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE selection END AS selection
FROM tutor_log
WHERE selection IS NULL OR selection NOT IN ('dorminButton1', 'done')
