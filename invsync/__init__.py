"""invsync: incremental inventory and order synchronisation on Spark.

Landed source records and raw API pages go in; cleaned target entities,
change sets, validated outgoing requests and committed snapshots come out.
Every job is a lazy DataFrame plan built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and picks the
join strategy, and the same operators run in batch jobs or Structured
Streaming micro-batches.
"""

AS_OF = "2026-01-01T00:00:00Z"
"""Default clock for jobs that stamp times; operators never read the wall clock."""

ECHO_MARKER = "replenix"
"""Text the target writes into orders it created itself (matched in any case)."""
