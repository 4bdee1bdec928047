-- Terminal attempts whose staging may be deleted.
WITH complete AS (
    SELECT DISTINCT d.workspace_id, d.job_id, d.job_run_id, d.repair_count, d.task_run_id, d.execution_count, d.invocation_id
    FROM (SELECT DISTINCT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, total_nodes FROM invocation_facts) d
    LEFT JOIN (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, count(*) AS node_rows
               FROM node_result_facts GROUP BY ALL) s
      ON d.workspace_id = s.workspace_id AND d.job_id = s.job_id AND d.job_run_id = s.job_run_id AND d.repair_count = s.repair_count AND d.task_run_id = s.task_run_id AND d.execution_count = s.execution_count AND d.invocation_id = s.invocation_id
    WHERE coalesce(s.node_rows, 0) = d.total_nodes
)
SELECT r.workspace_id, r.job_id, r.job_run_id, r.repair_count, r.task_run_id, r.execution_count, r.capture_status, r.staging_cleanup_error_code
FROM capture_registry r
WHERE r.staging_cleanup_status = 'PENDING'
  AND (r.capture_status = 'NOT_PRODUCED'
       OR (r.capture_status = 'QUARANTINED' AND r.archive_sha256 IS NOT NULL)
       OR (r.capture_status = 'COMPLETE' AND r.archive_sha256 IS NOT NULL
           AND r.invocation_id IS NOT NULL
           AND EXISTS (SELECT 1 FROM complete c
                       WHERE c.workspace_id = r.workspace_id AND c.job_id = r.job_id AND c.job_run_id = r.job_run_id AND c.repair_count = r.repair_count AND c.task_run_id = r.task_run_id AND c.execution_count = r.execution_count AND c.invocation_id = r.invocation_id)))
