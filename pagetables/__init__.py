"""Turn stored listing pages and scraped quote records into clean relational tables.

The package is organised by role:

- ``sources``: readers and writers for Parquet inputs, JSON, CSV and catalog tables.
- ``functions``: column expressions (trimming, measures, URL handling, log parsing) and the
  small per-page HTML helper that runs inside Spark tasks.
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, dense IDs, normalization,
  extraction, chain walks, reports, sketches, text models).
- ``plans``: whole flows that compose operators and store their results.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
