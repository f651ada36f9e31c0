-- Rows whose event time is earlier than the latest time of the same student's rows with smaller export rows.
WITH t AS (
  SELECT export_row, transaction_id, anon_student_id, cf_tutor_event_time AS event_time,
         try_strptime(cf_tutor_event_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g'])::TIMESTAMP AS ts
  FROM tutor_log
  WHERE anon_student_id IS NOT NULL AND anon_student_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND regexp_matches(cf_tutor_event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$')
), w AS (
  SELECT *, max(ts) OVER (PARTITION BY anon_student_id ORDER BY export_row
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM t WHERE ts IS NOT NULL
)
SELECT export_row, transaction_id, anon_student_id, event_time, latest_before
FROM w WHERE ts < latest_before
