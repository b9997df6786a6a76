"""Incremental versions of the log and arrival jobs (Structured Streaming).

Each job reads new files from a folder as they arrive, keeps its progress in a
checkpoint folder, and writes to a sink that a restart neither loses nor
repeats rows in.
"""
