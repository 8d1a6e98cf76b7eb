"""cinestat: batch and streaming analytics over a film catalogue, its ratings and a staff directory.

Every job is a Spark DataFrame plan: tables are read from Parquet (or from raw CSV/text lines),
filtered, joined and aggregated by Catalyst, and written with Spark's own writers.

Sub-packages:

* ``sources``   - reading Parquet tables, raw CSV and comma-split text; single-file sinks.
* ``functions`` - column expressions: placeholder checks, number parsing, UTC calendar helpers.
* ``operators`` - reusable plan pieces: size-checked broadcast, strategy joins, best-per-group.
* ``plans``     - the analytical queries and end-to-end jobs, one function per query.
* ``streaming`` - Structured Streaming versions of the rating jobs.
"""

__version__ = "0.1.0"
