-- Log rows that are not hint requests; a missing response type stays.
SELECT export_row, transaction_id,
       CASE WHEN student_response_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE student_response_type END AS student_response_type
FROM tutor_log
WHERE student_response_type IS DISTINCT FROM 'HINT_REQUEST'
