-- Keys recorded twice, and keys with an unknown cleanup status.
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, 'DUPLICATE_REGISTRY_KEY' AS error_code, count(*) AS rows
FROM capture_registry GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, 'STAGING_CLEANUP_STATE_INVALID', count(*)
FROM capture_registry
WHERE staging_cleanup_status IS NULL OR staging_cleanup_status NOT IN ('PENDING', 'DELETED')
GROUP BY ALL
