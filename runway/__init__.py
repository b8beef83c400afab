"""runway: Spark jobs that take tabular data from raw sources to model scores.

Subpackages:

- ``sources``: table access, partitioned JDBC scans, CSV reads and Parquet sinks.
- ``functions``: column-expression builders (JSON payloads, tree scoring, latest-value picks).
- ``operators``: DataFrame-to-DataFrame transforms (enrichment, audits, features, splits,
  trees, metrics, registry and run-log queries, request handling).
- ``plans``: whole jobs over a folder of tables, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs for scoring and monitoring requests.
"""

__version__ = "0.1.0"
