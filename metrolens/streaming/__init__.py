"""Incremental jobs on Structured Streaming.

Deliveries land as files in a folder.  Each micro-batch is handled in
``foreachBatch``: its rows go to an append-only log partitioned by
(partition value, batch id), written with dynamic partition overwrite so a
batch replayed after a failure replaces its own files instead of adding
copies.  The published table is then rebuilt, from the log, for exactly
the partitions (years) the batch touched, again by dynamic partition
overwrite.  Because the table is a pure function of the log, a crash at
any point is repaired by the replay; the stream's checkpoint in the shared
checkpoint folder records which batches are done.
"""
