-- Reference result of the cross page duplicates report, in DuckDB SQL over the stored tables.
WITH e AS (SELECT export_id, unnest(results) AS e FROM export_pages),
i AS (SELECT export_id, e.log.log_id AS log_id FROM e WHERE e.log.log_id IS NOT NULL)
SELECT log_id, count(*) AS occurrences, count(DISTINCT export_id) AS documents FROM i GROUP BY log_id HAVING count(*) > 1
