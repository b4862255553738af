-- Reference result of the critical share by service report, in DuckDB SQL over the stored tables.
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
SELECT service, count(*) AS log_count, count(*) FILTER (WHERE in_crit) AS critical_count,
    count(*) FILTER (WHERE in_warn) AS warning_count, count(*) FILTER (WHERE in_samp) AS sample_count,
    CAST((count(*) FILTER (WHERE in_crit) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS critical_pct
FROM tiers GROUP BY service
