-- Every policy column with its category and whether the log has a column of that exact name.
SELECT DISTINCT p.column_name, p.category, c.column_name IS NOT NULL AS present
FROM column_policy p
LEFT JOIN (SELECT column_name FROM (DESCRIBE tutor_log)) c ON c.column_name = p.column_name
