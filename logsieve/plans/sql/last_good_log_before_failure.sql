-- Reference result of the report of the last good log before a failure, in DuckDB SQL over the stored tables.
WITH flagged AS (
    SELECT *,
        level IN ('Critical', 'Error', 'Fatal', 'CRITICAL', 'ERROR', 'FATAL', 'Severe', 'SEVERE') AS crit_level,
        level IN ('Warning', 'Warn', 'WARNING', 'WARN') AS warn_level,
        level IN ('Info', 'Debug', 'Trace', 'INFO', 'DEBUG', 'TRACE') AS samp_level,
        regexp_matches(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error|exception|failed|failure|critical|fatal|crash|panic|timeout|refused|denied|unauthorized') AS flag
    FROM log_records
), tiers AS (
    SELECT *,
        coalesce(crit_level OR flag, false) AS in_crit,
        coalesce(warn_level, false) AS in_warn,
        coalesce(samp_level AND flag = false, false) AS in_samp
    FROM flagged
), good AS (
    SELECT k8s_pod_name, ingested_at AS good_ingested_at, log_id AS good_log_id, message AS good_message
    FROM tiers WHERE NOT in_crit AND k8s_pod_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k8s_pod_name, ingested_at ORDER BY log_id NULLS FIRST, message NULLS FIRST) = 1
), failed AS (
    SELECT log_id, k8s_pod_name, ingested_at FROM tiers WHERE in_crit AND k8s_pod_name IS NOT NULL
)
SELECT log_id, failed.k8s_pod_name, ingested_at, good_log_id, good_message, good_ingested_at
FROM failed ASOF LEFT JOIN good ON failed.k8s_pod_name = good.k8s_pod_name AND failed.ingested_at > good.good_ingested_at
