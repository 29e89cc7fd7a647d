"""Named SQL functions for queries written in Spark SQL.

The legacy money cleaning is registered as a SQL function, so SQL text and
DataFrame code can call it by name. It is a SQL-bodied function: Spark inlines
its body, so it stays inside whole-stage code generation and starts no Python
worker.
"""

from pyspark.sql import Column, SparkSession, functions as F

LEGACY_MONEY_FUNCTION = "legacy_money_text"


def register_legacy_money_function(spark: SparkSession, name: str = LEGACY_MONEY_FUNCTION) -> str:
    """Register ``name(text)`` as the legacy textual money cleaning for this session."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        "RETURN replace(replace(replace(s, '€', ''), 'K', '000'), 'M', '000000')"
    )
    return name


def call_named(name: str, *cols: Column | str) -> Column:
    """Apply a registered function by name to columns."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])
