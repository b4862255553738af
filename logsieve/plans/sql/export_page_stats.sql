-- Reference result of the export page stats report, in DuckDB SQL over the stored tables.
SELECT export_id, file_name,
    CASE WHEN results IS NULL THEN 'null' WHEN len(results) = 0 THEN 'empty' ELSE 'ok' END AS results_state,
    CAST(CASE WHEN results IS NOT NULL THEN len(results) ELSE 0 END AS INTEGER) AS element_count,
    CAST(CASE WHEN results IS NOT NULL THEN len(list_filter(results, lambda x: x IS NULL)) ELSE 0 END AS INTEGER) AS null_elements,
    CAST(CASE WHEN results IS NOT NULL THEN len(list_filter(results, lambda x: x IS NOT NULL AND x.log IS NULL)) ELSE 0 END AS INTEGER) AS null_logs
FROM export_pages
