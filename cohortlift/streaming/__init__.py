"""Structured Streaming versions of the daily-active-user, retention and revenue jobs.

Each job reads a folder of Parquet files that grows as the feed delivers,
keeps its progress and state in a checkpoint folder, and writes one
increment per micro-batch with ``foreachBatch``.  A batch replayed after a
failure adds nothing twice. Increments are folded into ever fewer, larger
tables as the stream goes on; the read side combines those into the final one.
"""
