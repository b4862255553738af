-- Reference result of the duplicate log report report, in DuckDB SQL over the stored tables.
WITH g AS (
    SELECT log_id, level, message, time, k8s_pod_name, k8s_namespace, service, host, trace_id, http_status_code, export_file, ingested_at, count(*) AS n FROM log_records GROUP BY ALL
)
SELECT log_id, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS distinct_rows,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM g GROUP BY log_id HAVING sum(n) > 1
