"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of arriving Parquet files, keeps its progress and
operator state in a checkpoint folder, and writes its result so that a
replayed micro-batch (after a failure or a restart) rewrites exactly what it
wrote before: sinks are keyed by the micro-batch id.
"""
