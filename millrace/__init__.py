"""millrace: stream ingestion and daily batch rollups on Apache Spark.

Two job families are covered:

* signup messages (JSON payloads delivered by a message broker) decoded into a
  flat, append-only users table, in batch or with Structured Streaming;
* landed comma-separated taxi trip files rolled up into per-day totals of
  distance, fare and trip time, written to tables or JSON text files.

Everything is expressed with Spark's DataFrame API and built-in expressions,
so Catalyst can prune, push down and fuse the work.  Column-level helpers live
in :mod:`millrace.functions`, DataFrame-to-DataFrame steps in
:mod:`millrace.operators`, readers and writers in :mod:`millrace.sources` and
:mod:`millrace.sinks`, streaming jobs in :mod:`millrace.streaming` and
ready-to-run jobs over a folder of input tables in :mod:`millrace.plans`.
"""

__version__ = "0.1.0"
