-- Reference result of the unknown level spellings report, in DuckDB SQL over the stored tables.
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
), u AS (
    SELECT level, count(*) AS log_count FROM flagged
    WHERE NOT coalesce(crit_level OR warn_level OR samp_level, false) GROUP BY level
 ), n AS (
    SELECT level, log_count,
        translate(regexp_replace(level, '^\s+|\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized_level
    FROM u
)
SELECT level, log_count,
    CASE WHEN normalized_level IN ('CRITICAL', 'ERROR', 'FATAL', 'SEVERE') THEN 'critical'
         WHEN normalized_level IN ('WARN', 'WARNING') THEN 'warning'
         WHEN normalized_level IN ('DEBUG', 'INFO', 'TRACE') THEN 'sample' END AS near_list
FROM n
