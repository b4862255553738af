-- Reference result of the twenty most frequent message templates, in DuckDB SQL over the stored tables.
WITH t AS (
    SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(message, '[0-9a-f]+|[^0-9a-f]+'), lambda r: CASE WHEN length(r) >= 8 AND regexp_matches(r, '^[0-9a-f]+$') AND regexp_matches(r, '[0-9]') THEN '<h>' ELSE r END), ''), '[0-9]+', '<n>', 'g') AS template
    FROM log_records WHERE message IS NOT NULL
)
SELECT template, count(*) AS approx_count FROM t GROUP BY template ORDER BY approx_count DESC, template LIMIT 20
