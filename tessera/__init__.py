"""tessera: Spark-native analytics for movie ratings, hotel-review text and shop orders.

Every analysis is a pure function from DataFrames to a lazy DataFrame, written with
built-in Spark expressions so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation.  Sub-packages:

- ``sources``   readers for the tables, CSV exports and raw text lines, a delimited-record
                parser with reject reasons, and the report sinks
- ``functions`` column expressions (tokenizers, parsers, bands, formatting)
- ``operators`` reusable compositions (one row per key, mergeable means and pivots,
                size-checked and hot-key-split joins, top-k, distributed rank, k-core)
- ``plans``     the analyses themselves, grouped by subject, including MLlib models
- ``streaming`` Structured Streaming versions of the running analyses, with
                exactly-once sinks
"""

__version__ = "0.1.0"
