-- Whether each registry row meets the bar of a normal successful capture.
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, capture_status,
       coalesce(capture_status = 'COMPLETE' AND capture_error_code IS NULL
                AND staging_cleanup_status = 'DELETED' AND archive_path IS NOT NULL
                AND archive_sha256 IS NOT NULL AND invocation_id IS NOT NULL AND file_count = 2
                AND workspace_id IS NOT NULL AND job_id IS NOT NULL AND job_run_id IS NOT NULL
                AND repair_count IS NOT NULL AND task_run_id IS NOT NULL
                AND execution_count IS NOT NULL, false) AS accepted
FROM capture_registry
