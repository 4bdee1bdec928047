-- Repair count: the greatest history position holding a task of the run with an
-- attempt number at most this task's (compared pair by pair).
WITH runs AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id, run_id
                                     ORDER BY observed_at DESC) AS n
        FROM job_runs WHERE completed)
    WHERE n = 1 AND start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 59 DAY), tasks AS (SELECT workspace_id, job_id, job_run_id, run_start_time, t.run_id AS task_run_id,
           t.task_key, coalesce(t.attempt_number, 0) AS attempt_number, t.result_state,
           t.termination_code, t.commands,
           CASE WHEN coalesce(t.attempt_number, 0) < 0 THEN 'RUN_IDENTIFIER_INVALID'
           END AS error_code
    FROM (SELECT workspace_id, job_id, run_id AS job_run_id, start_time AS run_start_time,
                 unnest(tasks) AS t
          FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id, run_id
                                     ORDER BY observed_at DESC) AS n
        FROM job_runs WHERE completed)
    WHERE n = 1 AND start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 59 DAY))
    WHERE t.task_key = 'dbt_build' AND t.run_id IS NOT NULL),
positions AS (
    SELECT r.workspace_id, r.job_id, r.run_id AS job_run_id, h.p, unnest(h.e.task_run_ids) AS id
    FROM runs r,
         LATERAL (SELECT unnest(range(0, len(r.repair_history))) AS p,
                         unnest(r.repair_history) AS e) h
),
anchors AS (
    SELECT p.workspace_id, p.job_id, p.job_run_id, p.p, t.attempt_number AS a
    FROM positions p JOIN tasks t
      ON t.workspace_id = p.workspace_id AND t.job_id = p.job_id
     AND t.job_run_id = p.job_run_id AND t.task_run_id = p.id
)
SELECT t.workspace_id, t.job_id, t.job_run_id, t.task_run_id,
       coalesce(max(a.p), 0)::INTEGER AS repair_count, (t.attempt_number + 1)::INTEGER AS execution_count
FROM tasks t
LEFT JOIN anchors a ON a.workspace_id = t.workspace_id AND a.job_id = t.job_id
                   AND a.job_run_id = t.job_run_id AND a.a <= t.attempt_number
WHERE t.error_code IS NULL
GROUP BY t.workspace_id, t.job_id, t.job_run_id, t.task_run_id, t.attempt_number
