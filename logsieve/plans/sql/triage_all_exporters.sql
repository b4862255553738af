-- Reference result of the triage of all exporters, in DuckDB SQL over the stored tables.
WITH elements AS (
    SELECT unnest(results) AS r FROM export_pages
), textual AS (
    SELECT 'flat' AS exporter, log_id, level, message, time, k8s_pod_name, host FROM log_records
    UNION ALL
    SELECT 'envelope', r.log.log_id, r.log.level, r.log.message, r.log.time, r.log."k8s.pod.name", r.log.host FROM elements
), common AS (
    SELECT exporter, log_id, level, message, CASE
            WHEN regexp_matches(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(
                regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2) || '.'
                || rpad(ltrim(regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), '.'), 6, '0')
                || CASE WHEN regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) END,
                '%Y-%m-%d %H:%M:%S.%f%z')
            WHEN regexp_matches(time, '^\d+$') AND try_cast(time AS BIGINT) <= 9223372036854775 THEN epoch_ms(try_cast(time AS BIGINT)) AT TIME ZONE 'UTC'
        END AS event_ts, k8s_pod_name, host FROM textual
    UNION ALL
    SELECT 'legacy', log_id, CASE WHEN level BETWEEN 0 AND 7
            THEN ['CRITICAL', 'CRITICAL', 'CRITICAL', 'ERROR', 'WARNING', 'NOTICE', 'INFO', 'DEBUG'][level + 1] ELSE CAST(level AS VARCHAR) END,
        message, epoch_ms(CASE WHEN time < 100000000000 THEN time * 1000 ELSE time END) AT TIME ZONE 'UTC', k8s_pod_name, host
    FROM legacy_records
)
SELECT *, regexp_matches(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error|exception|failed|failure|critical|fatal|crash|panic|timeout|refused|denied|unauthorized') AS has_critical_pattern FROM common
