"""Declared schemas of the raw feeds and of the tables the jobs write.

Every table is read with a declared schema, never an inferred one, so that
numeric-looking text such as ``'004'`` or ``'2O'`` stays text until a job
parses it on purpose.
"""

from pyspark.sql import types as T

# Continent codes of the partition domain, in the order the ingest lists them.
# ``NA`` is North America and is always a value, never a null marker.
CONTINENTS = ("AF", "AS", "EU", "NA", "SA", "OC", "AN")

# Identity of a row of the keyed players table.
IDENTITY = ("continent", "country_code", "player_id")

COUNTRY_FEED = T.StructType(
    [
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# One element of the JSON array in a country feed page; every field is text.
COUNTRY_ELEMENT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("code", "name", "fullName", "iso3", "number", "countryContinent")
    ]
)

COUNTRY_ROWS = T.StructType([T.StructField("page_no", T.IntegerType())] + COUNTRY_ELEMENT.fields)

_PLAYER_TEXT = ("name", "age", "nationality", "fifa_score", "club", "value", "salary")

PLAYER_FEED = T.StructType(
    [T.StructField("player_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in _PLAYER_TEXT]
    + [T.StructField("last_update_time", T.TimestampNTZType())]
)

PLAYER_CHANGES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("last_update_time", T.TimestampNTZType()),
        T.StructField("player_id", T.LongType()),
    ]
    + [T.StructField(n, T.StringType()) for n in _PLAYER_TEXT]
)

PLAYER_DELETES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

STUDENT_SCORES = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("score", T.StringType()),
    ]
)

RAW_TABLES = {
    "country_feed": COUNTRY_FEED,
    "player_feed": PLAYER_FEED,
    "player_changes": PLAYER_CHANGES,
    "player_deletes": PLAYER_DELETES,
    "student_scores": STUDENT_SCORES,
}

MONEY = T.DecimalType(18, 2)

# The enriched players table, in its column order.
ENRICHED = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("continent", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("fifa_score", T.IntegerType()),
        T.StructField("club", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("salary_n", MONEY),
        T.StructField("value_n", MONEY),
        T.StructField("last_update_time", T.TimestampNTZType()),
    ]
)
ENRICHED_COLUMNS = tuple(ENRICHED.fieldNames())

# The keyed table also remembers the change file that each row came from; null for the full player file.
SOURCE_COLUMNS = ("file_time", "file_name")
KEYED = T.StructType(ENRICHED.fields + [T.StructField("file_time", T.TimestampNTZType()), T.StructField("file_name", T.StringType())])

# Columns whose change makes a stored player row differ from a batch row;
# the identity and last_update_time do not count.
COMPARED_COLUMNS = (
    "country_name",
    "player_name",
    "age",
    "value",
    "fifa_score",
    "club",
    "salary",
    "salary_n",
    "value_n",
)

SUMMARY = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("club", T.StringType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("total_salary", T.DoubleType()),
    ]
)


def partitioned_last(schema: T.StructType, column: str) -> T.StructType:
    """The schema as a partitioned Parquet or CSV read returns it: ``column`` last."""
    fields = [f for f in schema.fields if f.name != column]
    return T.StructType(fields + [schema[column]])
