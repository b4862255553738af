"""Declared schemas of the exporters' JSON files.

Passing a schema skips the inference pass over every file and keeps one
stray document (an empty ``results`` array, a field of another type) from
changing the shape or the column types of a whole run. Streams require one.
"""

from __future__ import annotations

# One envelope document: a page of results, each holding one log record.
ENVELOPE_SCHEMA = (
    "export_id bigint, file_name string, page bigint, cursor string, "
    "results array<struct<timestamp: string, cursor: string, log: struct<"
    "log_id: string, level: string, message: string, time: string, "
    "`k8s.pod.name`: string, `k8s.namespace`: string, service: string, host: string, trace_id: string, "
    "http: struct<`status.code`: bigint, method: string>>>>, "
    "received_at string"
)

# One record of a flat export, as JSON text gives it (times stay text).
FLAT_RECORD_SCHEMA = (
    "export_file string, host string, http_status_code bigint, ingested_at string, k8s_namespace string, "
    "k8s_pod_name string, level string, log_id string, message string, service string, time string, "
    "trace_id string"
)

# The same record with the arrival instant as a timestamp, for streams that
# window or order by arrival.
FLAT_RECORD_TIMED_SCHEMA = FLAT_RECORD_SCHEMA.replace("ingested_at string", "ingested_at timestamp")
