-- Log loss of predicting each attempt from one column's value, as seen among the students of the other four folds.
WITH attempts AS (
  SELECT DISTINCT ON (transaction_id) *,
         CAST(('0x' || substr(md5('2025:' || anon_student_id), 1, 8)) AS UBIGINT) % 100 % 5 AS fold
  FROM tutor_log
  WHERE transaction_id NOT IN (SELECT transaction_id FROM excluded_transactions WHERE transaction_id IS NOT NULL)
    AND outcome NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND anon_student_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND problem_name IS DISTINCT FROM 'survey' AND student_response_type IS DISTINCT FROM 'HINT_REQUEST'
    AND (selection IS NULL OR selection NOT IN ('dorminButton1', 'done'))
), texts AS (
  SELECT fold, (outcome = 'CORRECT')::INT AS y, CAST(COLUMNS(* EXCLUDE (fold, outcome)) AS VARCHAR) FROM attempts
), long AS (
  SELECT * FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (* EXCLUDE (fold, y)))
), cells AS (
  SELECT column_name, fold, CASE WHEN v NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN v END AS v, count(*) AS n, sum(y) AS k
  FROM long GROUP BY ALL
), totals AS (
  SELECT fold, (sum(k) OVER () - k + 1) / (sum(n) OVER () - n + 2) AS s
  FROM (SELECT fold, count(*) AS n, sum(y) AS k FROM texts GROUP BY fold)
), judged AS (
  SELECT column_name, n, k, s,
         (sum(k) OVER same - k + s) / (sum(n) OVER same - n + 1) AS p
  FROM cells JOIN totals USING (fold)
  WINDOW same AS (PARTITION BY column_name, v)
)
SELECT column_name, any_value(category) AS category,
       -sum(k * ln(p) + (n - k) * ln(1 - p)) / sum(n) AS log_loss,
       -sum(k * ln(s) + (n - k) * ln(1 - s)) / sum(n) AS base_loss
FROM judged LEFT JOIN (SELECT DISTINCT column_name, category FROM column_policy) USING (column_name)
GROUP BY column_name
