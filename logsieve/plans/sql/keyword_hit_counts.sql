-- Reference result of the keyword hit counts report, in DuckDB SQL over the stored tables.
SELECT 'error' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error')) AS log_count FROM log_records
UNION ALL
SELECT 'exception' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'exception')) AS log_count FROM log_records
UNION ALL
SELECT 'failed' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'failed')) AS log_count FROM log_records
UNION ALL
SELECT 'failure' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'failure')) AS log_count FROM log_records
UNION ALL
SELECT 'critical' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'critical')) AS log_count FROM log_records
UNION ALL
SELECT 'fatal' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'fatal')) AS log_count FROM log_records
UNION ALL
SELECT 'crash' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'crash')) AS log_count FROM log_records
UNION ALL
SELECT 'panic' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'panic')) AS log_count FROM log_records
UNION ALL
SELECT 'timeout' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'timeout')) AS log_count FROM log_records
UNION ALL
SELECT 'refused' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'refused')) AS log_count FROM log_records
UNION ALL
SELECT 'denied' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'denied')) AS log_count FROM log_records
UNION ALL
SELECT 'unauthorized' AS keyword, count(*) FILTER (WHERE contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'unauthorized')) AS log_count FROM log_records
