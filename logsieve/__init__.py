"""logsieve: log triage and analytics on Apache Spark.

Raw JSON log exports (envelope documents or flat record arrays) are flattened,
stamped, flagged for alarming keywords and routed into overlapping critical,
warning and sample tier tables, with summaries, distributions, previews and
audits returned as DataFrames. Files in CSV, JSON, Parquet or Avro can be
loaded into tables, and streaming variants run the same rules on arriving files.

Subpackages:

* ``functions``: triage rules and shared column expressions;
* ``sources``: scans and sinks;
* ``operators``: DataFrame-to-DataFrame transformations and reports;
* ``plans``: end-to-end jobs (triage, inspect, convert, incremental);
* ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
