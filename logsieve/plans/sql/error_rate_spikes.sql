-- Reference result of the error rate spikes report, in DuckDB SQL over the stored tables.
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
), base AS (
    SELECT service, in_crit, epoch_us(ingested_at) // 3600000000 AS h FROM tiers WHERE service IS NOT NULL
), first_hour AS (SELECT min(h) AS h0 FROM base),
hc AS (SELECT service, h, count(*) AS c FROM base WHERE in_crit GROUP BY 1, 2),
b AS (
    SELECT a.service, a.h, a.c,
        CAST(coalesce((SELECT sum(p.c) FROM hc p WHERE p.service = a.service AND p.h BETWEEN a.h - 24 AND a.h - 1), 0) AS DOUBLE) / 24.0 AS baseline
    FROM hc a
)
SELECT service, to_timestamp(h * 3600) AS hour_start, c AS critical_count, baseline
FROM b, first_hour WHERE h >= h0 + 24 AND c >= 10 AND c > 3 * baseline
