"""Structured Streaming jobs.

Each job reads arriving files with an explicit schema, keeps its progress in a
checkpoint folder, and writes through a sink that is idempotent per micro-batch: either
Spark's file sink (exactly-once through its commit log) or a ``foreachBatch`` writer that
overwrites the folder of its own batch id, so a batch replayed after a failure replaces
its earlier output instead of adding to it.
"""
