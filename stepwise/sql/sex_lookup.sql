-- Each student's last answer to the sex question by export row, null when that answer is missing.
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
)
SELECT anon_student_id, arg_max_null(input, src_row) AS sex
FROM log
WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
  AND outcome IS NOT NULL
  AND problem_name = 'survey'
  AND selection = 'dorminComboBox1'
GROUP BY anon_student_id
