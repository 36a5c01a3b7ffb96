"""tillroll: Spark jobs for an online shop's purchase events.

Purchases travel as JSON messages on a topic. The library parses and enriches them,
lands them in an hour-partitioned Parquet lake and a document sink, keeps per-day
revenue, quantity, order and buyer metrics current through repeatable upserts, drains
the raw topic into an archive in bounded runs, and reports on data quality, ingest lag
and stream freshness. Every job is a DataFrame or Structured Streaming plan; the same
column functions serve batch and streaming.
"""

__version__ = "0.1.0"
