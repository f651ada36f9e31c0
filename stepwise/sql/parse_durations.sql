-- Each step's duration as seconds: a decimal number, else null.
SELECT export_row, transaction_id, duration_sec,
       CASE WHEN duration_sec NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND regexp_matches(duration_sec, '^[0-9]+(\.[0-9]+)?$')
            THEN CAST(duration_sec AS DOUBLE) END AS step_duration
FROM tutor_log
