-- Reference result of the stack trace heads report, in DuckDB SQL over the stored tables.
SELECT log_id, split_part(message, chr(10), 1) AS first_line,
    CAST(length(message) - length(replace(message, chr(10), '')) + 1 AS INTEGER) AS line_count,
    CASE WHEN regexp_matches(message, '(?m)^Caused by: ') THEN regexp_extract(message, '(?m)^Caused by: (.*)$', 1) END AS caused_by
FROM log_records WHERE contains(message, chr(10))
