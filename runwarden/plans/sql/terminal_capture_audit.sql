-- Registry rows per key with the smallest status and code.
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, count(*) AS rows, min(capture_status) AS capture_status,
       min(capture_error_code) AS capture_error_code
FROM capture_registry GROUP BY ALL
