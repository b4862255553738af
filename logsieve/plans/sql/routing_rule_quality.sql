-- Reference result of the routing rule quality report, in DuckDB SQL over the stored tables.
WITH latest AS (
    SELECT log_id, level, message, time, k8s_pod_name, k8s_namespace, service, host, trace_id, http_status_code, export_file, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingested_at DESC,
            level ASC NULLS FIRST, message ASC NULLS FIRST, time ASC NULLS FIRST, k8s_pod_name ASC NULLS FIRST,
            host ASC NULLS FIRST, trace_id ASC NULLS FIRST, http_status_code ASC NULLS FIRST, export_file ASC NULLS FIRST,
            k8s_namespace ASC NULLS FIRST, service ASC NULLS FIRST) AS rn
        FROM log_records
    ) WHERE rn = 1
), flagged AS (
    SELECT *,
        level IN ('Critical', 'Error', 'Fatal', 'CRITICAL', 'ERROR', 'FATAL', 'Severe', 'SEVERE') AS crit_level,
        level IN ('Warning', 'Warn', 'WARNING', 'WARN') AS warn_level,
        level IN ('Info', 'Debug', 'Trace', 'INFO', 'DEBUG', 'TRACE') AS samp_level,
        regexp_matches(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error|exception|failed|failure|critical|fatal|crash|panic|timeout|refused|denied|unauthorized') AS flag
    FROM latest
), tiers AS (
    SELECT *,
        coalesce(crit_level OR flag, false) AS in_crit,
        coalesce(warn_level, false) AS in_warn,
        coalesce(samp_level AND flag = false, false) AS in_samp
    FROM flagged
), judged AS (
    SELECT log_id, last(is_incident ORDER BY labeled_at, is_incident) AS is_incident FROM triage_labels GROUP BY log_id
), both_sides AS (
    SELECT *, translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered FROM tiers JOIN judged USING (log_id)
), rules AS (
    SELECT unnest(['error', 'exception', 'failed', 'failure', 'critical', 'fatal', 'crash', 'panic', 'timeout', 'refused', 'denied', 'unauthorized', 'critical_level', 'critical_tier', 'warning_tier', 'sample_tier', 'no_tier']) AS rule
), matched AS (
    SELECT rule, is_incident FROM rules JOIN both_sides ON CASE rule
        WHEN 'critical_level' THEN crit_level WHEN 'critical_tier' THEN in_crit WHEN 'warning_tier' THEN in_warn WHEN 'sample_tier' THEN in_samp
        WHEN 'no_tier' THEN NOT in_crit AND NOT in_warn AND NOT in_samp ELSE contains(lowered, rule) END
), counted AS (
    SELECT rule, count(is_incident) AS matched_count, count(*) FILTER (is_incident = 1) AS incident_count FROM rules LEFT JOIN matched USING (rule) GROUP BY rule
)
SELECT rule, matched_count, incident_count, incident_count / nullif(matched_count, 0) AS precision,
    incident_count / nullif((SELECT count(*) FROM both_sides WHERE is_incident = 1), 0) AS recall
FROM counted
