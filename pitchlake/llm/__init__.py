"""Operations for preparing language-model training data from a documents table.

Each module holds one operation on DataFrames and a job ``job(spark, tables_dir)``
that applies it to the whole ``documents`` table. Nothing else in the library
imports this package.
"""
