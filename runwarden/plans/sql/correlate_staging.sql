-- Valid staged attempts of listed runs, checked against build tasks and repairs.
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
    WHERE t.task_key = 'dbt_build' AND t.run_id IS NOT NULL), attempts AS (SELECT path, workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
           CASE WHEN workspace_id IS NULL OR job_id IS NULL OR job_run_id IS NULL OR repair_count IS NULL OR task_run_id IS NULL OR execution_count IS NULL OR workspace_id < 1 OR job_id < 1 OR job_run_id < 1 OR task_run_id < 1 THEN 'RUN_IDENTIFIER_INVALID'
                WHEN count(*) FILTER (WHERE NOT (workspace_id IS NULL OR job_id IS NULL OR job_run_id IS NULL OR repair_count IS NULL OR task_run_id IS NULL OR execution_count IS NULL OR workspace_id < 1 OR job_id < 1 OR job_run_id < 1 OR task_run_id < 1)) OVER (PARTITION BY workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count) > 1
                  THEN 'DUPLICATE_ATTEMPT_STAGING' END AS error_code
    FROM (SELECT path,
           TRY_CAST(regexp_extract(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)', 1) AS BIGINT) AS workspace_id,
           TRY_CAST(regexp_extract(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)', 2) AS BIGINT) AS job_id,
           TRY_CAST(regexp_extract(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)', 3) AS BIGINT) AS job_run_id,
           TRY_CAST(regexp_extract(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)', 4) AS INTEGER) AS repair_count,
           TRY_CAST(regexp_extract(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)', 5) AS BIGINT) AS task_run_id,
           TRY_CAST(regexp_extract(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)', 6) AS INTEGER) AS execution_count
    FROM staged_files
    WHERE is_dir AND regexp_full_match(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)'))),
allowed AS (
    SELECT workspace_id, job_id, job_run_id, task_run_id FROM tasks
    UNION
    SELECT workspace_id, job_id, run_id, unnest(e.task_run_ids)
    FROM (SELECT workspace_id, job_id, run_id, unnest(repair_history) AS e FROM runs)
),
states AS (
    SELECT workspace_id, job_id, job_run_id, task_run_id, min(CASE WHEN result_state IS NOT NULL THEN CASE WHEN result_state IS NULL OR length(lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 0 OR length(lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 128 OR regexp_matches(lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x00-\x1f]') THEN 'unknown' ELSE lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END ELSE CASE CASE WHEN termination_code IS NULL OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 0 OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 128 OR regexp_matches(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x00-\x1f]') THEN 'unknown' ELSE lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END WHEN 'run_execution_error' THEN 'failed' WHEN 'timed_out' THEN 'timedout' WHEN 'cancelled' THEN 'canceled' ELSE CASE WHEN termination_code IS NULL OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 0 OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 128 OR regexp_matches(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x00-\x1f]') THEN 'unknown' ELSE lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END END END) AS s
    FROM tasks GROUP BY ALL
)
SELECT a.workspace_id, a.job_id, a.job_run_id, a.repair_count, a.task_run_id,
       a.execution_count, 'dbt_build' AS task_key, coalesce(s.s, 'unknown') AS upstream_result_state,
       r.start_time AS run_start_time,
       CASE WHEN NOT EXISTS (SELECT 1 FROM allowed w
                             WHERE w.workspace_id = a.workspace_id AND w.job_id = a.job_id
                               AND w.job_run_id = a.job_run_id AND w.task_run_id = a.task_run_id)
            THEN 'STAGING_TASK_RUN_UNCORRELATED' END AS error_code
FROM attempts a
JOIN runs r ON r.workspace_id = a.workspace_id AND r.job_id = a.job_id AND r.run_id = a.job_run_id
LEFT JOIN states s ON s.workspace_id = a.workspace_id AND s.job_id = a.job_id
                  AND s.job_run_id = a.job_run_id AND s.task_run_id = a.task_run_id
WHERE a.error_code IS NULL
