"""Structured Streaming versions of the cleaning, monthly rating and theme jobs.

Each job reads landed feed files as a stream, keeps its deduplication state
in the checkpoint (RocksDB state store), and writes through a sink with
exactly-once commits, so a stop at any point followed by a restart with the
same checkpoint neither loses nor repeats rows.
"""
