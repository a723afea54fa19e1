"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run with the same ``output_dir``,
updates its tables and returns the main one. With ``spark.cohortwise.triggerSeconds`` set, it
keeps polling the source and returns when its query is stopped.

Late data is always included, so no job sets a watermark; use the RocksDB state store, as
``cohortwise.session`` does, to keep the state off-heap. The ``*_sql`` modules define the expected
final results in plain DuckDB SQL, for the tests.
"""
