"""lakeside: data-lake engineering jobs written on the PySpark DataFrame, SQL and
Structured Streaming APIs.

Subpackages:

* ``sources``   - readers for the lake's formats (Parquet, CSV, JSON, XML, ORC, GeoJSON,
  key-value exports) and the table loader.
* ``functions`` - column expressions (CRC-32 buckets, salts, date parsing, word tokens,
  point-in-polygon tests, payload decoding).
* ``operators`` - DataFrame-to-DataFrame building blocks (flattening, keyed upserts,
  hash-partitioned and salted layouts, ledgers, spatial joins, word scores, metrics).
* ``streaming`` - Structured Streaming jobs (shard ingest with offsets, notice
  registration, windowed event counts).
* ``plans``     - the named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
