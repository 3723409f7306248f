"""Incremental jobs on Structured Streaming.

Sources are tables read as streams of files.  Cross-batch de-duplication
uses Spark's stateful ``dropDuplicates`` (its state is checkpointed, so a
restart neither forgets nor repeats rows).  Results are written either by a
file sink (exactly-once through its commit log) or from ``foreachBatch`` as
partitions keyed by batch id and overwritten on replay, which makes every
write idempotent.
"""
