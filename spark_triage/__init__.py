"""Error-spike triage for application logs, built on Spark.

The package decodes JSON log records, keeps per-status counts over time, raises
alerts when both the error rate and the error count pass their thresholds,
retrieves runbook passages for each alert from a chunked and embedded
knowledge base, and asks a caller-supplied language model for a short
root-cause note.  Every step is a ``DataFrame -> DataFrame`` function that
runs on the cluster, in batch or under Structured Streaming.

Layout:

* ``functions``  column expressions (JSON decoding, time parsing, hashing
  embedder, labels, prompt rendering)
* ``sources``    readers and writers: log records, runbook files, and the
  metrics, alert and vector-collection tables
* ``operators``  the relational work: counts, error statistics, alert rule,
  evidence, chunking, nearest-neighbour search, context and generation
* ``streaming``  the live processor (two streaming queries), also for a run
  that has many trigger intervals to catch up on
* ``plans``      ready-made jobs over a folder of input tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
