-- The 0/1 label of each cleaned attempt and its text again.
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
), labelled AS (
  SELECT * FROM log
  WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
    AND outcome IS NOT NULL
), cleaned AS (
  SELECT * REPLACE (CASE WHEN problem_name = 'articleTutorA' THEN 'articleTutor-A' ELSE problem_name END AS problem_name)
  FROM labelled
  WHERE problem_name IS DISTINCT FROM 'survey'
    AND student_response_type IS DISTINCT FROM 'HINT_REQUEST'
    AND (selection IS NULL OR selection NOT IN ('dorminButton1', 'done'))
), labels AS (
  SELECT src_row, transaction_id, CASE outcome WHEN 'CORRECT' THEN 1 WHEN 'INCORRECT' THEN 0 END AS label FROM cleaned
)
SELECT src_row, transaction_id, label, CASE label WHEN 1 THEN 'CORRECT' WHEN 0 THEN 'INCORRECT' END AS outcome_text
FROM labels
