"""encore: a Spark-native ETL and analytics library for music-streaming activity logs.

It turns raw JSON activity logs and song-catalogue records into typed staging
tables and a star schema (one song-play fact table with user, song, artist and
time dimensions), and answers the reporting questions analysts ask of it.

Layout:

- ``functions``: column expressions (time parts, lenient ids, text normalisation).
- ``operators``: reusable DataFrame operators (latest row per key, dense
  surrogate keys, constraint checks, gap sessions, graph propagation, sketches).
- ``sources``: readers and loaders (JSON by path mapping or by key name, CSV,
  load-error capture, key-range reads).
- ``plans``: the star-schema builds, reports and warehouse operations.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
