-- Reference result of the dedupe log records report, in DuckDB SQL over the stored tables.
SELECT log_id, level, message, time, k8s_pod_name, k8s_namespace, service, host, trace_id, http_status_code, export_file, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingested_at DESC,
        level ASC NULLS FIRST, message ASC NULLS FIRST, time ASC NULLS FIRST, k8s_pod_name ASC NULLS FIRST,
        host ASC NULLS FIRST, trace_id ASC NULLS FIRST, http_status_code ASC NULLS FIRST, export_file ASC NULLS FIRST,
        k8s_namespace ASC NULLS FIRST, service ASC NULLS FIRST) AS rn
    FROM log_records
) WHERE rn = 1
