-- Reference result of the level distribution report, in DuckDB SQL over the stored tables.
SELECT level, count(*) AS log_count FROM log_records GROUP BY level
