-- Reference result of the preview critical report, in DuckDB SQL over the stored tables.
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
)
SELECT CASE WHEN length(log_id) > 80 THEN substr(log_id, 1, 77) || '...' ELSE log_id END AS log_id, CASE WHEN length(level) > 80 THEN substr(level, 1, 77) || '...' ELSE level END AS level, CASE WHEN length(message) > 80 THEN substr(message, 1, 77) || '...' ELSE message END AS message, CASE WHEN length(time) > 80 THEN substr(time, 1, 77) || '...' ELSE time END AS time, CASE WHEN length(k8s_pod_name) > 80 THEN substr(k8s_pod_name, 1, 77) || '...' ELSE k8s_pod_name END AS k8s_pod_name
FROM (
    SELECT * FROM tiers WHERE in_crit
    ORDER BY log_id ASC NULLS FIRST, ingested_at ASC NULLS FIRST, level ASC NULLS FIRST, message ASC NULLS FIRST,
        time ASC NULLS FIRST, k8s_pod_name ASC NULLS FIRST
    LIMIT 5
)
