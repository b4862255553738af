-- Reference result of the validate log records report, in DuckDB SQL over the stored tables.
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
), v AS (
    SELECT *, CASE
        WHEN regexp_matches(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(
            regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2) || '.'
            || rpad(ltrim(regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), '.'), 6, '0')
            || CASE WHEN regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) END,
            '%Y-%m-%d %H:%M:%S.%f%z')
        WHEN regexp_matches(time, '^\d+$') AND try_cast(time AS BIGINT) <= 9223372036854775 THEN epoch_ms(try_cast(time AS BIGINT)) AT TIME ZONE 'UTC'
    END AS event_ts FROM flagged
), c AS (
    SELECT
        count(*) FILTER (WHERE level IS NULL OR level = '') AS r0,
        count(*) FILTER (WHERE level IS NOT NULL AND level <> '' AND NOT coalesce(crit_level OR warn_level OR samp_level, false)) AS r1,
        count(*) FILTER (WHERE message IS NULL) AS r2,
        count(*) FILTER (WHERE message = '') AS r3,
        count(*) FILTER (WHERE event_ts IS NULL) AS r4,
        count(*) FILTER (WHERE k8s_pod_name IS NULL) AS r5,
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM log_records WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS r6
    FROM v
)
SELECT 'level_null' AS rule, r0 AS log_count FROM c
UNION ALL SELECT 'level_unlisted', r1 FROM c
UNION ALL SELECT 'message_null', r2 FROM c
UNION ALL SELECT 'message_empty', r3 FROM c
UNION ALL SELECT 'time_unparseable', r4 FROM c
UNION ALL SELECT 'pod_null', r5 FROM c
UNION ALL SELECT 'repeated_id', r6 FROM c
