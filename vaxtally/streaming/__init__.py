"""Streaming jobs that update results incrementally as records, revisions and files arrive.

Reports can arrive months late and duplicates arbitrarily far apart, so streams use no watermarks
and never drop late data. State bounded by label cardinality is kept in Spark's state store. State
that grows with the record count is kept in date-partitioned tables, from which each micro-batch
reads only the partitions it needs.

Each stream owns one folder containing its checkpoint and tables. When restarted with that folder,
it resumes from the checkpoint.
"""
