-- Reference result of lifting each element's log fields to columns, names not yet normalized, in DuckDB SQL.
SELECT e.timestamp AS event_timestamp, e.log.log_id AS log_id, e.log.level AS level, e.log.message AS message,
    e.log.time AS time, e.log."k8s.pod.name" AS "k8s.pod.name", e.log."k8s.namespace" AS "k8s.namespace",
    e.log.service AS service, e.log.host AS host, e.log.trace_id AS trace_id, e.log.http AS http
FROM (SELECT unnest(results) AS e FROM export_pages)
