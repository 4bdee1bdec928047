-- Null rows of each required column of the three fact tables.
SELECT 'capture_registry' AS table_name, 'workspace_id' AS column_name, count(*) FILTER (WHERE workspace_id IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'job_id' AS column_name, count(*) FILTER (WHERE job_id IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'job_run_id' AS column_name, count(*) FILTER (WHERE job_run_id IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'repair_count' AS column_name, count(*) FILTER (WHERE repair_count IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'task_run_id' AS column_name, count(*) FILTER (WHERE task_run_id IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'execution_count' AS column_name, count(*) FILTER (WHERE execution_count IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'task_key' AS column_name, count(*) FILTER (WHERE task_key IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'upstream_result_state' AS column_name, count(*) FILTER (WHERE upstream_result_state IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'capture_status' AS column_name, count(*) FILTER (WHERE capture_status IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'captured_at' AS column_name, count(*) FILTER (WHERE captured_at IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'staging_cleanup_status' AS column_name, count(*) FILTER (WHERE staging_cleanup_status IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'staging_cleanup_updated_at' AS column_name, count(*) FILTER (WHERE staging_cleanup_updated_at IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'capture_registry' AS table_name, 'parser_version' AS column_name, count(*) FILTER (WHERE parser_version IS NULL) AS null_rows FROM capture_registry
UNION ALL
SELECT 'invocation_facts' AS table_name, 'workspace_id' AS column_name, count(*) FILTER (WHERE workspace_id IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'job_id' AS column_name, count(*) FILTER (WHERE job_id IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'job_run_id' AS column_name, count(*) FILTER (WHERE job_run_id IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'repair_count' AS column_name, count(*) FILTER (WHERE repair_count IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'task_run_id' AS column_name, count(*) FILTER (WHERE task_run_id IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'execution_count' AS column_name, count(*) FILTER (WHERE execution_count IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'invocation_id' AS column_name, count(*) FILTER (WHERE invocation_id IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'generated_at' AS column_name, count(*) FILTER (WHERE generated_at IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'dbt_version' AS column_name, count(*) FILTER (WHERE dbt_version IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'adapter_type' AS column_name, count(*) FILTER (WHERE adapter_type IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'command' AS column_name, count(*) FILTER (WHERE command IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'invocation_status' AS column_name, count(*) FILTER (WHERE invocation_status IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'elapsed_seconds' AS column_name, count(*) FILTER (WHERE elapsed_seconds IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'total_nodes' AS column_name, count(*) FILTER (WHERE total_nodes IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'success_nodes' AS column_name, count(*) FILTER (WHERE success_nodes IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'warning_nodes' AS column_name, count(*) FILTER (WHERE warning_nodes IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'failed_nodes' AS column_name, count(*) FILTER (WHERE failed_nodes IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'skipped_nodes' AS column_name, count(*) FILTER (WHERE skipped_nodes IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'manifest_sha256' AS column_name, count(*) FILTER (WHERE manifest_sha256 IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'parser_version' AS column_name, count(*) FILTER (WHERE parser_version IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'invocation_facts' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM invocation_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'workspace_id' AS column_name, count(*) FILTER (WHERE workspace_id IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'job_id' AS column_name, count(*) FILTER (WHERE job_id IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'job_run_id' AS column_name, count(*) FILTER (WHERE job_run_id IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'repair_count' AS column_name, count(*) FILTER (WHERE repair_count IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'task_run_id' AS column_name, count(*) FILTER (WHERE task_run_id IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'execution_count' AS column_name, count(*) FILTER (WHERE execution_count IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'invocation_id' AS column_name, count(*) FILTER (WHERE invocation_id IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'unique_id' AS column_name, count(*) FILTER (WHERE unique_id IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'resource_type' AS column_name, count(*) FILTER (WHERE resource_type IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'node_name' AS column_name, count(*) FILTER (WHERE node_name IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'execution_seconds' AS column_name, count(*) FILTER (WHERE execution_seconds IS NULL) AS null_rows FROM node_result_facts
UNION ALL
SELECT 'node_result_facts' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM node_result_facts
