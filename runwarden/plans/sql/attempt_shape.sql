-- Seeds, models and tests per complete attempt, and rows the seeds loaded.
WITH complete AS (
    SELECT DISTINCT d.workspace_id, d.job_id, d.job_run_id, d.repair_count, d.task_run_id, d.execution_count, d.invocation_id
    FROM (SELECT DISTINCT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, total_nodes FROM invocation_facts) d
    LEFT JOIN (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, count(*) AS node_rows
               FROM node_result_facts GROUP BY ALL) s
      ON d.workspace_id = s.workspace_id AND d.job_id = s.job_id AND d.job_run_id = s.job_run_id AND d.repair_count = s.repair_count AND d.task_run_id = s.task_run_id AND d.execution_count = s.execution_count AND d.invocation_id = s.invocation_id
    WHERE coalesce(s.node_rows, 0) = d.total_nodes
), health AS (
    SELECT n.* FROM node_result_facts n
    WHERE EXISTS (SELECT 1 FROM capture_registry r
                  WHERE r.workspace_id = n.workspace_id AND r.job_id = n.job_id AND r.job_run_id = n.job_run_id AND r.repair_count = n.repair_count AND r.task_run_id = n.task_run_id AND r.execution_count = n.execution_count AND r.invocation_id = n.invocation_id
                    AND r.capture_status = 'COMPLETE' AND r.archive_sha256 IS NOT NULL)
      AND EXISTS (SELECT 1 FROM complete c
                  WHERE c.workspace_id = n.workspace_id AND c.job_id = n.job_id AND c.job_run_id = n.job_run_id AND c.repair_count = n.repair_count AND c.task_run_id = n.task_run_id AND c.execution_count = n.execution_count AND c.invocation_id = n.invocation_id)
)
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id,
       count(*) FILTER (WHERE resource_type = 'seed') AS seeds,
       count(*) FILTER (WHERE resource_type = 'model') AS models,
       count(*) FILTER (WHERE resource_type = 'test') AS tests,
       sum(rows_affected) FILTER (WHERE resource_type = 'seed') AS seed_rows_affected
FROM health GROUP BY ALL
