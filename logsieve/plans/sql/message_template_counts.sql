-- Reference result of the message template counts, in DuckDB SQL over the stored tables.
-- Messages split into maximal runs of lower-case hex characters and other text; runs of 8 or more holding a digit
-- become <h>, then every remaining digit run becomes <n>.
WITH t AS (
    SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(message, '[0-9a-f]+|[^0-9a-f]+'), lambda r: CASE WHEN length(r) >= 8 AND regexp_matches(r, '^[0-9a-f]+$') AND regexp_matches(r, '[0-9]') THEN '<h>' ELSE r END), ''), '[0-9]+', '<n>', 'g') AS template, service
    FROM log_records WHERE message IS NOT NULL
)
SELECT template, count(*) AS log_count, count(DISTINCT service) AS service_count FROM t GROUP BY template
