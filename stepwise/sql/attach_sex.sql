-- Each cleaned attempt with its student's last sex answer (null without one or without a student).
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
), labelled AS (
  SELECT * FROM log
  WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
    AND outcome IS NOT NULL
), sex AS (
  SELECT anon_student_id, arg_max_null(input, src_row) AS sex FROM labelled
  WHERE problem_name = 'survey' AND selection = 'dorminComboBox1' GROUP BY anon_student_id
)
SELECT c.src_row, c.transaction_id, c.anon_student_id, s.sex
FROM labelled c LEFT JOIN sex s ON c.anon_student_id = s.anon_student_id
WHERE c.problem_name IS DISTINCT FROM 'survey'
  AND c.student_response_type IS DISTINCT FROM 'HINT_REQUEST'
  AND (c.selection IS NULL OR c.selection NOT IN ('dorminButton1', 'done'))
