-- Reference result of the count logs report, in DuckDB SQL over the stored tables.
SELECT count(*) AS total_logs FROM (SELECT unnest(results) AS e FROM export_pages)
