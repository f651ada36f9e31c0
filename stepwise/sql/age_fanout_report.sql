-- Students with two or more accepted age answers, their cleaned attempts and the copies those make.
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
), answers AS (
  SELECT anon_student_id, count(*) AS accepted_answers
  FROM labelled
  WHERE problem_name = 'survey' AND selection = 'dorminTextField1' AND regexp_matches(input, '^\p{Nd}')
    AND anon_student_id IS NOT NULL
  GROUP BY anon_student_id HAVING count(*) >= 2
), attempts AS (
  SELECT anon_student_id, count(*) AS attempts FROM cleaned GROUP BY anon_student_id
)
SELECT a.anon_student_id, a.accepted_answers, coalesce(t.attempts, 0) AS attempts,
       coalesce(t.attempts, 0) * a.accepted_answers AS engineered_copies
FROM answers a LEFT JOIN attempts t ON a.anon_student_id = t.anon_student_id
