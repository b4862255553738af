-- Reference result of the late arrival report report, in DuckDB SQL over the stored tables.
WITH e AS (SELECT service, ingested_at, CASE
        WHEN regexp_matches(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(
            regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' ' || regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 2) || '.'
            || rpad(ltrim(regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 3), '.'), 6, '0')
            || CASE WHEN regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', 4) END,
            '%Y-%m-%d %H:%M:%S.%f%z')
        WHEN regexp_matches(time, '^\d+$') AND try_cast(time AS BIGINT) <= 9223372036854775 THEN epoch_ms(try_cast(time AS BIGINT)) AT TIME ZONE 'UTC'
    END AS event_ts FROM log_records),
l AS (SELECT service, event_ts, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000.0 AS late FROM e)
SELECT service, count(event_ts) AS parsed_count, count(*) FILTER (WHERE late > 3600) AS late_count,
    max(late) AS max_lateness_seconds
FROM l GROUP BY service HAVING count(event_ts) > 0
