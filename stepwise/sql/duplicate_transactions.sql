-- Transaction ids on several rows, and whether the copies agree in every column.
SELECT transaction_id, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM tutor_log t
GROUP BY transaction_id
HAVING count(*) >= 2
