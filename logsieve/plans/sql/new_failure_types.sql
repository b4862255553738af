-- Reference result of the new failure types report, in DuckDB SQL over the stored tables.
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
), lines AS (
    SELECT *, split_part(message, chr(10), 1) AS line, CAST(ingested_at AS DATE) AS day FROM tiers WHERE in_crit AND message IS NOT NULL
), typed AS (
    SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(line, '[0-9a-f]+|[^0-9a-f]+'), lambda r: CASE WHEN length(r) >= 8 AND regexp_matches(r, '^[0-9a-f]+$') AND regexp_matches(r, '[0-9]') THEN '<h>' ELSE r END), ''), '[0-9]+', '<n>', 'g') AS failure_type, day, service, log_id, ingested_at FROM lines
), first_days AS (
    SELECT failure_type, min(day) AS day FROM typed GROUP BY failure_type
)
SELECT failure_type, day, count(*) AS log_count, count(DISTINCT service) AS service_count,
    first(log_id ORDER BY ingested_at, log_id) AS first_log_id
FROM typed JOIN first_days USING (failure_type, day)
WHERE day > (SELECT min(day) FROM typed)
GROUP BY failure_type, day
