-- Reference result of the quarantine bad records report, in DuckDB SQL over the stored tables.
SELECT * FROM (
    SELECT log_id, level, message, time, k8s_pod_name, k8s_namespace, service, host, trace_id, http_status_code, export_file, ingested_at,
        CASE WHEN message IS NULL THEN 'message_null'
             WHEN level IS NULL OR level = '' THEN 'level_null'
             WHEN (CASE
        WHEN regexp_matches(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(
            regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2) || '.'
            || rpad(ltrim(regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), '.'), 6, '0')
            || CASE WHEN regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) END,
            '%Y-%m-%d %H:%M:%S.%f%z')
        WHEN regexp_matches(time, '^\d+$') AND try_cast(time AS BIGINT) <= 9223372036854775 THEN epoch_ms(try_cast(time AS BIGINT)) AT TIME ZONE 'UTC'
    END) IS NULL THEN 'time_unparseable' END AS reason
    FROM log_records
) WHERE reason IS NOT NULL
