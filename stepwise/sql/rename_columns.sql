-- Duration and tutor event time under their engineered names, values unchanged.
SELECT transaction_id, export_row, duration_sec AS step_duration, cf_tutor_event_time AS time
FROM tutor_log
