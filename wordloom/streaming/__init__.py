"""Structured Streaming versions of the running counts.

Every query reads a stream of corpus lines (``path, line_id, line,
written_at, landed_at``), keeps its progress and state in a checkpoint
folder, and publishes results through ``foreachBatch`` into folders keyed by
the micro-batch id.  A replayed micro-batch (after a stop or a lost
executor) rewrites exactly its own folder, so results are exactly-once.
"""
