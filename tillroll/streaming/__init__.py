"""Structured Streaming jobs.

Each job reads an input table as a file stream, keeps its progress in a
checkpoint under the shared checkpoint folder, and writes every micro-batch
with ``foreachBatch`` into its own ``batch_id=N`` partition.  Rewriting a
partition replaces it, so a batch replayed after a failure overwrites its
own earlier attempt instead of adding rows: together with the checkpoint
this gives exactly-once output across stops and restarts.
"""
