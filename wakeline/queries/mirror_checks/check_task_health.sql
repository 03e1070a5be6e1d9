SELECT run_id, task_name, state, scheduled_time, error_message
FROM task_runs
QUALIFY row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC) <= 20
    AND task_name IN ('T_LOAD_S3', 'T_MERGE_MIRROR')
