-- Present session ids used by two or more distinct present students.
SELECT session_id,
       count(DISTINCT CASE WHEN anon_student_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN anon_student_id END) AS students,
       count(*) AS rows
FROM tutor_log
WHERE session_id IS NOT NULL AND session_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY session_id
HAVING students >= 2
