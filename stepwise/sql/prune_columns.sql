-- The raw log without the columns the policy drops when cleaning (values unchanged).
SELECT transaction_id, anon_student_id, session_id, duration_sec, student_response_type, level_unit, problem_name,
       problem_view, attempt_at_step, outcome, selection, input, help_level, condition_name, cf_tutor_event_time
FROM tutor_log
