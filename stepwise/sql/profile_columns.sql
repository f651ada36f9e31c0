-- Per raw column: rows, present values, distinct present values and the category they give.
WITH t AS (SELECT * REPLACE (CAST(export_row AS VARCHAR) AS export_row) FROM tutor_log),
long AS (UNPIVOT (SELECT * FROM t) ON COLUMNS(*) INTO NAME column_name VALUE v),
present AS (
  SELECT column_name, count(*) AS present, count(DISTINCT v) AS distinct_values
  FROM long WHERE v NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY column_name
),
cols AS (SELECT column_name FROM (DESCRIBE tutor_log))
SELECT c.column_name, (SELECT count(*) FROM tutor_log) AS rows, coalesce(p.present, 0) AS present, coalesce(p.distinct_values, 0) AS distinct_values,
       CASE WHEN coalesce(p.present, 0) = 0 THEN 'empty'
            WHEN p.present = (SELECT count(*) FROM tutor_log) AND p.distinct_values = 1 THEN 'constant'
            WHEN p.present <= (SELECT count(*) FROM tutor_log) * 0.5 THEN 'sparse' ELSE 'kept' END AS category
FROM cols c LEFT JOIN present p ON p.column_name = c.column_name
