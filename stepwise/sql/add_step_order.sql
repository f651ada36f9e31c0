-- Step order of every attempt with a session.
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
),
labelled AS (
  SELECT * FROM log
  WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
    AND outcome IS NOT NULL
),
cleaned AS (
  SELECT * REPLACE (CASE WHEN problem_name = 'articleTutorA' THEN 'articleTutor-A' ELSE problem_name END AS problem_name),
         strptime(split_part(cf_tutor_event_time, ' ', 1), '%Y-%m-%d')::DATE AS new_date,
         regexp_replace(split_part(cf_tutor_event_time, ' ', 2), ':[^:]*$', '') AS minute_token,
         CAST(duration_sec AS DECIMAL(28, 6)) AS dur,
         CASE outcome WHEN 'CORRECT' THEN 1 WHEN 'INCORRECT' THEN 0 END AS label,
         CAST(substr(selection, position('Box' IN selection) + 3) AS INTEGER) AS step_number
  FROM labelled
  WHERE problem_name IS DISTINCT FROM 'survey'
    AND student_response_type IS DISTINCT FROM 'HINT_REQUEST'
    AND (selection IS NULL OR selection NOT IN ('dorminButton1', 'done'))
),
ages AS (
  SELECT anon_student_id, src_row AS age_src_row
  FROM labelled
  WHERE problem_name = 'survey' AND selection = 'dorminTextField1' AND regexp_matches(input, '^\p{Nd}')
),
rows AS (
  SELECT c.*, a.age_src_row, row_number() OVER () AS seq,
         lpad(split_part(minute_token, ':', 1), 2, '0') || ':' || lpad(split_part(minute_token, ':', 2), 2, '0') || ':'
           || lpad(coalesce(nullif(split_part(minute_token, ':', 3), ''), '0'), 2, '0') AS new_time
  FROM cleaned c LEFT JOIN ages a ON c.anon_student_id = a.anon_student_id
),
features AS (
  SELECT *,
    CASE WHEN anon_student_id IS NOT NULL AND session_id IS NOT NULL AND dur IS NOT NULL THEN
      CAST(sum(dur) OVER (PARTITION BY anon_student_id, session_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) END AS problem_duration,
    CASE WHEN anon_student_id IS NOT NULL AND dur IS NOT NULL THEN
      CAST(sum(dur) OVER (PARTITION BY anon_student_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) END AS total_duration,
    CASE WHEN anon_student_id IS NOT NULL AND session_id IS NOT NULL THEN
      CAST(sum(label) OVER (PARTITION BY anon_student_id, session_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS problem_correct,
    CASE WHEN anon_student_id IS NOT NULL THEN
      CAST(sum(label) OVER (PARTITION BY anon_student_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS total_correct,
    CASE WHEN anon_student_id IS NOT NULL AND session_id IS NOT NULL THEN
      avg(label) OVER (PARTITION BY anon_student_id, session_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS problem_pc,
    CASE WHEN anon_student_id IS NOT NULL THEN
      avg(label) OVER (PARTITION BY anon_student_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS total_pc,
    CASE WHEN anon_student_id IS NOT NULL AND session_id IS NOT NULL THEN
      avg(label) OVER (PARTITION BY anon_student_id, session_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prior_problem_pc,
    CASE WHEN anon_student_id IS NOT NULL THEN
      avg(label) OVER (PARTITION BY anon_student_id ORDER BY new_date, new_time, src_row, age_src_row NULLS LAST, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prior_total_pc
  FROM rows
),
stepped AS (
  SELECT *,
    CAST(step_number - lag(step_number) OVER (PARTITION BY session_id
         ORDER BY anon_student_id NULLS LAST, new_date, new_time, src_row, age_src_row NULLS LAST, seq) AS INTEGER) AS step_delta
  FROM features
  WHERE session_id IS NOT NULL
),
engineered AS (
  SELECT *,
    CASE WHEN step_delta IS NULL THEN 'First' WHEN step_delta = 0 THEN 'Same' WHEN step_delta = 1 THEN 'Next'
         WHEN step_delta > 1 THEN 'Skip Ahead' ELSE 'Skip Back' END AS step_order
  FROM stepped
)
SELECT src_row, transaction_id, anon_student_id, session_id, age_src_row, step_order FROM engineered
