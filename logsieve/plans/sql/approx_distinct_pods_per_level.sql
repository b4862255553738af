-- Reference result of the distinct pods per raw level report (exact counts), in DuckDB SQL over the stored tables.
SELECT level, count(DISTINCT k8s_pod_name) AS approx_pods FROM log_records GROUP BY level
