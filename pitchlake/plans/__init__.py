"""The player jobs: ingest, summary, reports, keyed-table merges, data checks.

Every job is a function ``job(spark, tables_dir, ...)`` that reads the raw
tables from ``tables_dir`` and returns a DataFrame; jobs that store a table
write it under a fresh folder of the shared checkpoint folder (or a target
path given as an argument) and return the stored rows.
"""
