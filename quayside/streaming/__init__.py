"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``start_*`` function takes streams from ``runtime.read_file_stream``, or a directory to monitor, and an
output directory. A matching ``read_*`` function returns the current table. The checkpoint is saved in the
output directory and writes are keyed by batch ID, so a restart neither loses nor duplicates data.
"""
