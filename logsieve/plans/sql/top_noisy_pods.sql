-- Reference result of the top noisy pods report, in DuckDB SQL over the stored tables.
SELECT CAST(row_number() OVER (ORDER BY log_count DESC, k8s_pod_name) AS INTEGER) AS rank, k8s_pod_name, log_count
FROM (SELECT k8s_pod_name, count(*) AS log_count FROM log_records WHERE k8s_pod_name IS NOT NULL GROUP BY 1)
ORDER BY log_count DESC, k8s_pod_name LIMIT 10
