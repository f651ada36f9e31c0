-- Log rows whose transaction id is not on the exclusion list (exact text).
SELECT export_row, transaction_id, anon_student_id
FROM tutor_log t
WHERE NOT EXISTS (SELECT 1 FROM excluded_transactions x WHERE x.transaction_id = t.transaction_id)
