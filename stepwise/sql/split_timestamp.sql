-- Date and time tokens of every present event time containing a space.
SELECT export_row, transaction_id,
       split_part(cf_tutor_event_time, ' ', 1) AS date_token,
       split_part(cf_tutor_event_time, ' ', 2) AS time_token
FROM tutor_log
WHERE cf_tutor_event_time IS NOT NULL AND cf_tutor_event_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND position(' ' IN cf_tutor_event_time) > 0
