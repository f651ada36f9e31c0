-- What follows each hint request on the same step of the same session, by hint level.
WITH log AS (
  SELECT DISTINCT export_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
), kept AS (
  SELECT export_row, transaction_id, anon_student_id, session_id, selection, help_level, outcome,
         CASE WHEN problem_name = 'articleTutorA' THEN 'articleTutor-A' ELSE problem_name END AS problem_name,
         student_response_type IS NOT DISTINCT FROM 'HINT_REQUEST' AS is_hint,
         CASE WHEN regexp_matches(cf_tutor_event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:')
              THEN CASE WHEN try_strptime(cf_tutor_event_time[:10], '%Y-%m-%d') IS NOT NULL THEN cf_tutor_event_time[:16] END END AS minute
  FROM log
  WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
    AND outcome IS NOT NULL AND problem_name IS DISTINCT FROM 'survey' AND selection NOT IN ('dorminButton1', 'done')
    AND anon_student_id IS NOT NULL AND session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY minute NULLS LAST, export_row) = 1
), followed AS (
  SELECT *, lead(CASE WHEN is_hint THEN 'hint' WHEN outcome = 'CORRECT' THEN 'correct' ELSE 'incorrect' END) OVER (
           PARTITION BY anon_student_id, session_id, problem_name, selection ORDER BY minute NULLS LAST, export_row, transaction_id) AS next
  FROM kept
)
SELECT problem_name, selection, help_level, count(*) AS requests,
       count(*) FILTER (next = 'hint') AS then_hint, count(*) FILTER (next = 'correct') AS then_correct,
       count(*) FILTER (next = 'incorrect') AS then_incorrect, count(*) FILTER (next IS NULL) AS then_nothing
FROM followed WHERE is_hint
GROUP BY ALL
