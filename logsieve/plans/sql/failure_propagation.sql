-- Reference result of the failure propagation report, in DuckDB SQL over the stored tables.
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
), failing AS (
    SELECT DISTINCT trace_id, service, CASE
            WHEN regexp_matches(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(
                regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2) || '.'
                || rpad(ltrim(regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), '.'), 6, '0')
                || CASE WHEN regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) END,
                '%Y-%m-%d %H:%M:%S.%f%z')
            WHEN regexp_matches(time, '^\d+$') AND try_cast(time AS BIGINT) <= 9223372036854775 THEN epoch_ms(try_cast(time AS BIGINT)) AT TIME ZONE 'UTC'
        END AS event_ts
    FROM tiers WHERE in_crit AND trace_id IS NOT NULL AND service IS NOT NULL
), origins AS (
    SELECT trace_id, service AS origin_service
    FROM failing WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY event_ts, service) = 1
)
SELECT origin_service, service AS affected_service, count(DISTINCT trace_id) AS trace_count
FROM failing JOIN origins USING (trace_id)
WHERE event_ts IS NOT NULL AND service <> origin_service
GROUP BY origin_service, service
