-- The minute token (H:M, or H:M:S) as zero-padded HH:MM:SS text, null when it is not a time.
WITH t AS (
  SELECT export_row, transaction_id,
         regexp_replace(split_part(cf_tutor_event_time, ' ', 2), ':[^:]*$', '') AS m
  FROM tutor_log
  WHERE cf_tutor_event_time IS NOT NULL AND cf_tutor_event_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND position(' ' IN cf_tutor_event_time) > 0
), p AS (
  SELECT export_row, transaction_id,
         regexp_matches(m, '^[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$') AS ok,
         regexp_extract(m, '^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$', 1) AS h,
         regexp_extract(m, '^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$', 2) AS mi,
         coalesce(nullif(regexp_extract(m, '^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$', 4), ''), '0') AS s
  FROM t
)
SELECT export_row, transaction_id,
       CASE WHEN ok AND h::INT <= 23 AND mi::INT <= 59 AND s::INT <= 59
            THEN lpad(h, 2, '0') || ':' || lpad(mi, 2, '0') || ':' || lpad(s, 2, '0') END AS new_time
FROM p
