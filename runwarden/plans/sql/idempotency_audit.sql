-- Row counts per complete attempt and whether it was recorded exactly once.
WITH keys AS (SELECT DISTINCT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count FROM capture_registry WHERE capture_status = 'COMPLETE'),
reg AS (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, count(*) AS c FROM capture_registry GROUP BY ALL),
inv AS (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, count(*) AS c FROM invocation_facts GROUP BY ALL),
nod AS (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, count(*) AS c, count(DISTINCT unique_id) AS d
        FROM node_result_facts GROUP BY ALL)
SELECT k.*, coalesce(reg.c, 0) AS registry_rows, coalesce(inv.c, 0) AS invocation_rows,
       coalesce(nod.c, 0) AS node_rows, coalesce(nod.d, 0) AS distinct_node_ids,
       coalesce(reg.c, 0) = 1 AND coalesce(inv.c, 0) = 1 AND coalesce(nod.c, 0) > 0
         AND coalesce(nod.c, 0) = coalesce(nod.d, 0) AS passed
FROM keys k
LEFT JOIN reg ON k.workspace_id = reg.workspace_id AND k.job_id = reg.job_id AND k.job_run_id = reg.job_run_id AND k.repair_count = reg.repair_count AND k.task_run_id = reg.task_run_id AND k.execution_count = reg.execution_count
LEFT JOIN inv ON k.workspace_id = inv.workspace_id AND k.job_id = inv.job_id AND k.job_run_id = inv.job_run_id AND k.repair_count = inv.repair_count AND k.task_run_id = inv.task_run_id AND k.execution_count = inv.execution_count
LEFT JOIN nod ON k.workspace_id = nod.workspace_id AND k.job_id = nod.job_id AND k.job_run_id = nod.job_run_id AND k.repair_count = nod.repair_count AND k.task_run_id = nod.task_run_id AND k.execution_count = nod.execution_count
