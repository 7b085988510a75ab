"""postwire: batch and streaming analytics over landed social-post messages.

The library turns raw message payloads (flat post and profile JSON from two
publish/subscribe topics, full nested posts from a Kafka topic) into typed
rows, follower filters, windowed word counts and per-user source digests.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so one definition serves a batch backfill and a Structured
Streaming job.  Layout:

- ``postwire.sources``   reading landed tables, Kafka, message tables, text shards
- ``postwire.functions`` column expressions (JSON fields, numbers, words, windows)
- ``postwire.operators`` DataFrame operators (parsing, filters, counts, digests)
- ``postwire.streaming`` arrival-clock watermarks and the streaming jobs
- ``postwire.plans``     end-to-end jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
