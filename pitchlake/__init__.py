"""Football-player analytics on Spark.

Turns the raw player file, the fetched country list and the weekly change and
delete files into a continent-partitioned players table, keeps a keyed copy of
it current through upserts, staged changes and deletes, and answers the summary
and ranking reports that the analysts read.

Layout:

- ``sources``: reading and writing tables (Parquet, CSV, the JSON country feed,
  catalog registration).
- ``functions``: column expressions (money text, integer text).
- ``operators``: generic DataFrame operations (dimension joins, grouped sums,
  top-k, latest row per key, upserts, change detection, event timelines).
- ``plans``: the player jobs built from them, each runnable as
  ``job(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs that apply delivered files once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
