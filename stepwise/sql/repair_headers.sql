-- Export headers per position, with repeats named header.k and blanks 'Unnamed: position'.
WITH p AS (SELECT DISTINCT position, export_header AS header FROM column_policy),
k AS (SELECT *, row_number() OVER (PARTITION BY header ORDER BY position) - 1 AS k FROM p)
SELECT CAST(position AS INTEGER) AS position, header,
       CASE WHEN header = '' THEN 'Unnamed: ' || position
            WHEN k > 0 THEN header || '.' || k ELSE header END AS repaired
FROM k
