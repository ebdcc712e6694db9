"""Structured Streaming versions of the recurring jobs.

Each stream reads newly landed files with a checkpoint and commits every micro-batch
with ``foreachBatch`` into the same partitioned tables the batch jobs use. A batch
merge is written so that replaying a batch, or seeing a slice's files split across
batches or out of order, gives the same table: the stored rows of the slices a batch
touches are merged with the batch and the slices are replaced. A restart therefore
neither loses nor repeats rows, and batch backfills can share the tables.
"""
