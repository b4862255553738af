-- Reference result of the convert parquet to table report, in DuckDB SQL over the stored tables.
SELECT log_id, level, message, time, k8s_pod_name, k8s_namespace, service, host, trace_id, http_status_code, export_file, ingested_at FROM log_records
