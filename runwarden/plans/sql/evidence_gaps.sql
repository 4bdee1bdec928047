-- Instrumented finished build attempts with no staging and no terminal record.
WITH tasks AS (SELECT workspace_id, job_id, job_run_id, run_start_time, t.run_id AS task_run_id,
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
    WHERE t.task_key = 'dbt_build' AND t.run_id IS NOT NULL
), attempts AS (SELECT path, workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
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
    WHERE is_dir AND regexp_full_match(path, '/mnt/staging/transform-runs/workspace_id=([0-9]+)/job_id=([0-9]+)/job_run_id=([0-9]+)/repair_count=([0-9]+)/task_run_id=([0-9]+)/execution_count=([0-9]+)'))
), state AS (WITH complete AS (
    SELECT DISTINCT d.workspace_id, d.job_id, d.job_run_id, d.repair_count, d.task_run_id, d.execution_count, d.invocation_id
    FROM (SELECT DISTINCT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, total_nodes FROM invocation_facts) d
    LEFT JOIN (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id, count(*) AS node_rows
               FROM node_result_facts GROUP BY ALL) s
      ON d.workspace_id = s.workspace_id AND d.job_id = s.job_id AND d.job_run_id = s.job_run_id AND d.repair_count = s.repair_count AND d.task_run_id = s.task_run_id AND d.execution_count = s.execution_count AND d.invocation_id = s.invocation_id
    WHERE coalesce(s.node_rows, 0) = d.total_nodes
)
SELECT r.workspace_id, r.job_id, r.job_run_id, r.repair_count, r.task_run_id, r.execution_count, r.task_key, r.upstream_result_state, r.capture_status, r.captured_at,
       r.staging_cleanup_status,
       coalesce(r.capture_status = 'NOT_PRODUCED'
                OR (r.capture_status = 'QUARANTINED' AND r.archive_sha256 IS NOT NULL)
                OR (r.capture_status = 'COMPLETE' AND r.archive_sha256 IS NOT NULL
                    AND r.invocation_id IS NOT NULL
                    AND EXISTS (SELECT 1 FROM complete c
                                WHERE c.workspace_id = r.workspace_id AND c.job_id = r.job_id AND c.job_run_id = r.job_run_id AND c.repair_count = r.repair_count AND c.task_run_id = r.task_run_id AND c.execution_count = r.execution_count AND c.invocation_id = r.invocation_id)),
                false) AS is_terminal
FROM capture_registry r
),
repairs AS (WITH runs AS (SELECT * FROM (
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
), states AS (WITH tasks AS (SELECT workspace_id, job_id, job_run_id, run_start_time, t.run_id AS task_run_id,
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
    WHERE t.task_key = 'dbt_build' AND t.run_id IS NOT NULL)
SELECT workspace_id, job_id, job_run_id, task_run_id, CASE WHEN result_state IS NOT NULL THEN CASE WHEN result_state IS NULL OR length(lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 0 OR length(lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 128 OR regexp_matches(lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x00-\x1f]') THEN 'unknown' ELSE lower(regexp_replace(result_state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END ELSE CASE CASE WHEN termination_code IS NULL OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 0 OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 128 OR regexp_matches(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x00-\x1f]') THEN 'unknown' ELSE lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END WHEN 'run_execution_error' THEN 'failed' WHEN 'timed_out' THEN 'timedout' WHEN 'cancelled' THEN 'canceled' ELSE CASE WHEN termination_code IS NULL OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 0 OR length(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 128 OR regexp_matches(lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x00-\x1f]') THEN 'unknown' ELSE lower(regexp_replace(termination_code, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END END END AS upstream_result_state
FROM tasks
), instrumented AS (WITH tasks AS (SELECT workspace_id, job_id, job_run_id, run_start_time, t.run_id AS task_run_id,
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
    WHERE t.task_key = 'dbt_build' AND t.run_id IS NOT NULL)
SELECT workspace_id, job_id, job_run_id, task_run_id,
       coalesce(len(list_filter(commands, lambda c: contains(c, '--target-path') AND contains(c, '/mnt/staging/transform-runs/') AND contains(c, 'workspace_id=') AND contains(c, 'job_id=') AND contains(c, 'job_run_id=') AND contains(c, 'repair_count=') AND contains(c, 'task_run_id=') AND contains(c, 'execution_count=') AND contains(c, '/target'))) > 0, false) AS instrumented
FROM tasks
)
SELECT t.workspace_id, t.job_id, t.job_run_id, r.repair_count, t.task_run_id, r.execution_count,
       'dbt_build' AS task_key, s.upstream_result_state, t.run_start_time
FROM tasks t
JOIN instrumented i USING (workspace_id, job_id, job_run_id, task_run_id)
JOIN repairs r USING (workspace_id, job_id, job_run_id, task_run_id)
JOIN states s USING (workspace_id, job_id, job_run_id, task_run_id)
WHERE t.error_code IS NULL AND i.instrumented
  AND NOT EXISTS (SELECT 1 FROM attempts a WHERE a.error_code IS NULL
                  AND a.workspace_id = t.workspace_id AND a.job_id = t.job_id
                  AND a.job_run_id = t.job_run_id AND a.task_run_id = t.task_run_id)
  AND NOT EXISTS (SELECT 1 FROM state c WHERE c.is_terminal
                  AND c.workspace_id = t.workspace_id AND c.job_id = t.job_id
                  AND c.job_run_id = t.job_run_id AND c.task_run_id = t.task_run_id)
