"""gridledger: Spark-native analytics for the job and task records of a distributed batch system.

The library turns raw extracts (archived jobs, a job status log, retry links, task snapshots
and task output formats) into typed records, per-job state summaries, retry lists and
format lists, and keeps them current in partitioned Parquet archives through upserts,
backfills and Structured Streaming. Everything is expressed with DataFrame operations so
that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
