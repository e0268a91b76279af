"""Every report and job as a function of a session and a folder that holds the shop's tables.

A job writes to a fresh scratch folder here. Jobs that read raw files get them restored from the
archive tables, and streaming jobs get their tables replayed in several batches. Amounts are
returned as doubles.

Where SQL can state a result, the ``_SQL`` constant beside the function states it for DuckDB in
the plainest way, and the tests hold the two against each other.
"""
