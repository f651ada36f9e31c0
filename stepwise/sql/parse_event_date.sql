-- The date token read as a YYYY-MM-DD calendar date, null when it is not one.
SELECT export_row, transaction_id,
       CASE WHEN regexp_matches(split_part(cf_tutor_event_time, ' ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(split_part(cf_tutor_event_time, ' ', 1), '%Y-%m-%d')::DATE END AS new_date
FROM tutor_log
WHERE cf_tutor_event_time IS NOT NULL AND cf_tutor_event_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND position(' ' IN cf_tutor_event_time) > 0
