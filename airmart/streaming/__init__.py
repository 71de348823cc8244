"""Incremental jobs on Structured Streaming: running flight revenue and daily departures.

Both read their table as a stream of files, keep their progress and state in
a checkpoint folder, and write each micro-batch idempotently, so a restart
after a stop neither loses nor double-counts rows.
"""
