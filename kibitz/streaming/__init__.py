"""Structured Streaming variants of ingestion and the reports.

Two patterns are used:

* Aggregations that are sums over distinct games (openings, corpus totals)
  are plain streaming aggregations after a stateful ``dropDuplicates``; their
  state lives in the checkpoint, and the result table is rewritten each
  micro-batch, so a restart resumes without loss or double counting.
* Results that depend on a whole file or a whole game in order (ingestion,
  tricky positions with late, out-of-order plies) land each micro-batch in a
  table partitioned by batch id (rewriting the same partition on a retry),
  then recompute only the files or game buckets the batch touched and replace
  their partitions of the result.  The landed data is the state, on shared
  storage instead of executor memory.
"""
