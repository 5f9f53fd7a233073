"""tidemark: event-log analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for traffic and advertising
metrics, running aggregates, top-k and deduplication, event-time windows,
sensor alerts, payment reconciliation and sequence detection, plus the batch
and Structured Streaming jobs built from them.

Subpackages:

* ``tidemark.sources``   -- reading logs, device lines, topic records; generators.
* ``tidemark.functions`` -- column expressions: tokenising, parsing, formatting, time.
* ``tidemark.operators`` -- the reusable operators (filters, scans, patterns, joins...).
* ``tidemark.plans``     -- the jobs over the log tables, each ``(spark, folder) -> DataFrame``.
* ``tidemark.streaming`` -- the Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
