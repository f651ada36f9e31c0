-- Roster problems per (student, issue): several splits, repeated entries, ids not in the log, unlisted students.
WITH log AS (
  SELECT export_row AS src_row,
         CASE WHEN COLUMNS(* EXCLUDE (export_row)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE COLUMNS(* EXCLUDE (export_row)) END
  FROM tutor_log
), cleaned AS (
  SELECT * FROM log
  WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = log.transaction_id)
    AND outcome IS NOT NULL
    AND problem_name IS DISTINCT FROM 'survey'
    AND student_response_type IS DISTINCT FROM 'HINT_REQUEST'
    AND (selection IS NULL OR selection NOT IN ('dorminButton1', 'done'))
), per AS (
  SELECT anon_student_id, array_to_string(list_sort(list_distinct(list(split))), ',') AS splits,
         count(DISTINCT split) AS n
  FROM split_roster GROUP BY anon_student_id
), issues AS (
  SELECT anon_student_id, 'multiple_splits' AS issue FROM per WHERE n >= 2
  UNION ALL
  SELECT DISTINCT anon_student_id, 'repeated' FROM split_roster GROUP BY anon_student_id, split HAVING count(*) > 1
  UNION ALL
  SELECT anon_student_id, 'not_in_log' FROM per p
  WHERE NOT EXISTS (SELECT 1 FROM tutor_log t WHERE t.anon_student_id = p.anon_student_id)
)
SELECT i.anon_student_id, i.issue, p.splits FROM issues i JOIN per p ON p.anon_student_id = i.anon_student_id
UNION ALL
SELECT DISTINCT c.anon_student_id, 'unlisted', '' FROM cleaned c
WHERE c.anon_student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM split_roster r WHERE r.anon_student_id = c.anon_student_id)
