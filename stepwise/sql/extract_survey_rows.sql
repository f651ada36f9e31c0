-- Labelled survey answers of transactions that are not excluded; hint and button filters do not apply.
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
)
SELECT src_row, transaction_id, anon_student_id, session_id, duration_sec AS step_duration, level_unit,
       problem_name, problem_view, attempt_at_step, selection, input, condition_name,
       cf_tutor_event_time AS time, outcome, student_response_type, help_level
FROM log
WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
  AND outcome IS NOT NULL
  AND problem_name = 'survey'
