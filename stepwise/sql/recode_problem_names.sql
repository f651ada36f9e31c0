-- Problem names with the old name articleTutorA merged into articleTutor-A.
SELECT export_row, transaction_id,
       CASE WHEN problem_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN problem_name = 'articleTutorA' THEN 'articleTutor-A'
            ELSE problem_name END AS problem_name
FROM tutor_log
