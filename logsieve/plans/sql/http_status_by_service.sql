-- Reference result of the http status by service report, in DuckDB SQL over the stored tables.
SELECT service,
    CASE WHEN http_status_code BETWEEN 100 AND 599 THEN CAST(http_status_code // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
    count(*) AS log_count
FROM log_records WHERE http_status_code IS NOT NULL GROUP BY 1, 2
