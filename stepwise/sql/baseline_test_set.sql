-- Cleaned rows of students the roster lists under 'test'.
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
)
SELECT src_row, transaction_id, anon_student_id, session_id, duration_sec AS step_duration, level_unit,
       CASE WHEN problem_name = 'articleTutorA' THEN 'articleTutor-A' ELSE problem_name END AS problem_name,
       problem_view, attempt_at_step, selection, input, condition_name, cf_tutor_event_time AS time, outcome
FROM log
WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
  AND outcome IS NOT NULL
  AND problem_name IS DISTINCT FROM 'survey'
  AND student_response_type IS DISTINCT FROM 'HINT_REQUEST'
  AND (selection IS NULL OR selection NOT IN ('dorminButton1', 'done'))
  AND anon_student_id IN (SELECT anon_student_id FROM split_roster WHERE split = 'test')
