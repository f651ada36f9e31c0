-- Distinct session ids of the cleaned attempts by first appearance (student, missing last; date; minute; export row).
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
), ordered AS (
  SELECT session_id, src_row,
         row_number() OVER (ORDER BY anon_student_id NULLS LAST,
                                     strptime(split_part(cf_tutor_event_time, ' ', 1), '%Y-%m-%d')::DATE,
                                     regexp_replace(split_part(cf_tutor_event_time, ' ', 2), ':[^:]*$', ''),
                                     src_row) AS pos
  FROM cleaned WHERE session_id IS NOT NULL
), firsts AS (
  SELECT session_id, arg_min(src_row, pos) AS first_src_row, min(pos) AS first_pos FROM ordered GROUP BY session_id
)
SELECT session_id, first_src_row, row_number() OVER (ORDER BY first_pos) AS first_rank FROM firsts
