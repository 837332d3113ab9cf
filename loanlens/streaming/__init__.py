"""Structured Streaming versions of the incremental jobs.

Each job keeps its per-key state in Spark's checkpointed state store and
writes the state rows it changes in a micro-batch to ``log/_batch=<id>``.  A
replayed batch (after a crash between the write and the commit) overwrites its
own folder, so no row is lost or counted twice; the current result is the
newest logged state per key, computed with ordinary aggregates.
"""
