-- Each distinct present student with an md5 bucket of '2025:' || id and the split it gives.
WITH s AS (
  SELECT DISTINCT anon_student_id FROM tutor_log
  WHERE anon_student_id IS NOT NULL AND anon_student_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), b AS (
  SELECT anon_student_id,
         CAST(CAST(('0x' || substr(md5('2025:' || anon_student_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM s
)
SELECT anon_student_id, bucket, CASE WHEN bucket < 20 THEN 'dev' WHEN bucket < 90 THEN 'cv' ELSE 'test' END AS split
FROM b
