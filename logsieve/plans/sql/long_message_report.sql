-- Reference result of the long message report report, in DuckDB SQL over the stored tables.
SELECT service, count(*) FILTER (WHERE length(message) > 80) AS long_count,
    CAST(max(length(message)) AS INTEGER) AS max_length
FROM log_records WHERE message IS NOT NULL GROUP BY service
