"""Structured Streaming jobs over raw feed streams.

Every job takes a streaming DataFrame of raw rows (from a file, Kafka or any other
source), a warehouse store and a checkpoint folder.  Sinks are ``foreachBatch``
upserts into versioned state on shared storage: each micro-batch commits under its
batch id, and a batch replayed after a restart finds its commit and changes
nothing, which together with the stream checkpoint gives exactly-once results.
"""
