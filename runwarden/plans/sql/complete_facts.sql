-- Declared invocations whose stored node rows equal their declared total.
WITH declared AS (
    SELECT DISTINCT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, total_nodes FROM invocation_facts
), stored AS (
    SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, count(*) AS node_rows
    FROM node_result_facts GROUP BY ALL
)
SELECT d.*
FROM declared d
LEFT JOIN stored s ON d.workspace_id = s.workspace_id AND d.job_id = s.job_id AND d.job_run_id = s.job_run_id AND d.repair_count = s.repair_count AND d.task_run_id = s.task_run_id AND d.execution_count = s.execution_count AND d.invocation_id = s.invocation_id
WHERE coalesce(s.node_rows, 0) = d.total_nodes
