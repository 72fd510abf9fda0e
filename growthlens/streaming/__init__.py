"""Structured Streaming jobs that incrementally update stored tables.

None of the jobs sets a watermark, because data arriving weeks late must still be counted. Their
state is therefore kept on disk: in the tables they maintain, or in RocksDB when it is a small
record per user.

Each job takes a streaming DataFrame and a `target` folder, which also holds its checkpoint, and
returns a `DataStreamWriter`. The caller sets the trigger and starts the query.
"""
