"""Structured Streaming versions of the incremental jobs.

Each job reads a folder (or glob) of Parquet files as they arrive, keeps its state in a
checkpoint folder so a stopped query resumes where it stopped, and writes to an output table.
``run`` drives a query with the ``availableNow`` trigger: it processes everything present,
in as many micro-batches as the source rate allows, and then stops.
"""
