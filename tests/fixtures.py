"""Small made-up export files for the edge-case tests (all values invented for the tests)."""

from __future__ import annotations

import json
import os

ENVELOPE = {
    "page": 1,
    "results": [
        {"timestamp": "2024-01-01T00:00:01Z", "cursor": "a",
         "log": {"log_id": "a1", "level": "ERROR", "message": "disk full", "time": "2024-01-01T00:00:00Z",
                 "k8s.pod.name": "pod-1", "http": {"status.code": 507}}},
        {"timestamp": "2024-01-01T00:00:03Z", "cursor": "b",
         "log": {"log_id": "a2", "level": "Info", "message": "started", "time": "2024-01-01T00:00:02Z",
                 "k8s.pod.name": "pod-2"}},
    ],
}

FLAT = [
    {"log_id": "b1", "level": "WARN", "message": "connection refused", "time": "2024-01-01T00:00:04Z",
     "k8s.pod.name": "pod-1"},
    {"log_id": "b2", "level": "DEBUG", "message": "cache hit", "time": "2024-01-01T00:00:05Z", "k8s.pod.name": "pod-3"},
]


def write(folder: str, name: str, doc) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(doc if isinstance(doc, str) else json.dumps(doc))
    return path


def json_lines(records) -> str:
    return "\n".join(json.dumps(r) for r in records) + "\n"
