"""The jobs as Structured Streaming queries over the landing feeds.

Every stream is read in arrival order and processed with ``foreachBatch``. State lives in
Parquet tables under a run folder, one ``batch_id=`` partition per micro-batch and table: a
batch reads only the partitions of earlier batches and overwrites its own, so a batch replayed
after a failure or restart rewrites exactly what it wrote before. Together with the stream's
checkpoint this makes every output exactly-once.

Lateness follows the batch jobs exactly: the largest event time of all earlier batches is
carried in a one-row-per-batch table, and within a batch the closers operator decides which
(event, window) pairs still count. Batch and stream therefore give the same final tables.
"""
