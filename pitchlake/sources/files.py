"""Parquet and CSV sinks and scans for partitioned tables.

Paths are Hadoop filesystem URIs, so the same code writes to a local folder,
HDFS or an object store. Partitioned writes never repartition by the partition
column first: one continent may hold a third of all rows, and a shuffle on it
would send them all to one task. Each task writes its own rows of every
partition instead, and ``maxRecordsPerFile`` keeps the files bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pitchlake.schemas import PLAYER_FEED, partitioned_last
from pitchlake.session import RunFolder

MAX_RECORDS_PER_FILE = 5_000_000

# CSV options that make a write and a read of the same files a round trip:
# every field quoted, doubled quotes inside fields, surrounding spaces kept,
# records spanning lines, times to the microsecond.
_CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _CSV_TIME,
}
_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A line of whole fields, each free of quotes or in quotes that close on the line. Possessive, so long fields take no stack.
_CSV_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
_CSV_WHOLE_LINE = rf"^(?![\x00-\x20]+\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+\r?\z"


def _writer(df: DataFrame, mode: str, overwrite: str = "static") -> DataFrameWriter:
    """A writer whose overwrite replaces the whole table unless asked otherwise, whatever the session's default."""
    options = {"maxRecordsPerFile": MAX_RECORDS_PER_FILE, "partitionOverwriteMode": overwrite}
    return df.write.mode(mode).options(**options)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a result, replacing an earlier one by default."""
    _writer(df, mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return None
        raise


def write_partitioned_parquet(
    df: DataFrame, path: str, column: str, mode: str = "errorifexists", dynamic: bool = False
) -> None:
    """Write ``df`` as Parquet with one ``column=value`` folder per value that has rows.

    ``mode`` defaults to failing when the target exists. With ``dynamic`` an
    overwrite replaces only the partitions present in ``df`` and leaves the
    others untouched.
    """
    _writer(df, mode, "dynamic" if dynamic else "static").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read a partitioned Parquet table back in ``schema``'s column order.

    The declared schema types the partition column as text, so codes such as
    ``NA`` are never inferred as anything else, and an empty table reads as no
    rows instead of failing.
    """
    return spark.read.schema(partitioned_last(schema, column)).parquet(path).select(*schema.fieldNames())


def scan_partitions(
    spark: SparkSession, path: str, schema: T.StructType, column: str, values: Iterable[str]
) -> DataFrame:
    """Rows of the listed partitions only; listed values without a folder give nothing.

    The filter is on the partition column, so the scan prunes folders instead
    of reading and discarding rows.
    """
    return read_partitioned(spark, path, schema, column).where(F.col(column).isin(list(values)))


def written_partitions(spark: SparkSession, path: str, column: str) -> list[str | None]:
    """The values of ``column`` that have files under ``path``, as the folder names say.

    Each file gives one row with its path; what the files hold is never read.
    """
    files = spark.read.format("binaryFile").load(path)
    folders = files.select(F.regexp_extract("path", rf"/{column}=([^/]*)/[^/]*$", 1)).distinct().collect()
    return [None if name == "__HIVE_DEFAULT_PARTITION__" else unquote(name) for (name,) in folders]


def stage_parquet(spark: SparkSession, df: DataFrame, name: str = "stage") -> tuple[DataFrame, RunFolder]:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: later stages read the stored files, so a lost
    executor re-runs only the tasks that read them, and a table that is about
    to be overwritten is no longer read by the plan that overwrites it. The
    folder is returned so the caller can remove it once it is consumed.
    """
    folder = RunFolder(spark, name)
    write_parquet(df, folder.root, mode="errorifexists")
    return read_parquet(spark, folder.root, df.schema), folder


def write_partitioned_csv(
    df: DataFrame, path: str, column: str, values: Sequence[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Export header CSV files, one folder per value of ``column`` that has rows.

    With ``values`` only those partitions are written. The options make the
    export a round trip with :func:`read_partitioned_csv`.
    """
    if values is not None:
        df = df.where(F.col(column).isin(list(values)))
    _writer(df, mode).partitionBy(column).options(**_CSV_WRITE).csv(path)


def _typed(col: str, dtype: T.DataType):
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(F.col(col), F.lit(_CSV_TIME)).alias(col)
    if isinstance(dtype, T.StringType):
        return F.col(col).cast("string").alias(col)
    return F.col(col).cast(dtype).alias(col)


def _csv_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Options that read the CSV files at ``path`` with as many tasks as their size allows.

    Spark splits a CSV file among tasks only when each line is a record. Where a field of any
    file spans lines, or the lines don't all end alike, each file is read by one task.
    """
    line = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path)
    returns = line.endswith("\r")
    alike = F.min(returns) == F.max(returns)
    whole = lines.agg((F.bool_and(line.rlike(_CSV_WHOLE_LINE)) & alike).alias("whole")).first().whole
    return _CSV_READ | {"multiLine": "false" if whole else "true"}


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read exported CSV back by header name, the partition column from the folders.

    Columns are read as text and typed by name, because a declared CSV schema
    binds by position and would silently mislabel files whose header order
    differs. An export without rows has no files and reads as an empty table.
    """
    try:
        raw = spark.read.options(**_csv_options(spark, path)).csv(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err.getCondition() or err):
            return spark.createDataFrame([], schema)
        raise
    return raw.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def _column_name(heading: str) -> str:
    """The column that a heading such as ``Fifa Score`` names."""
    return "_".join(heading.lower().split())


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Lines of a delivered CSV file or folder, and the lines that don't fit its header.

    Headings name the columns of ``schema`` in any order, case and with spaces for
    underscores; others are ignored, and a missing one is an error. Fields are read as text and
    typed by name, an empty one as null; all other text is kept as it is, white space and
    line breaks included. A line with more or fewer fields than the header goes, as text, to
    the second table (``line``). All files of a folder must have the same header.
    """
    read_options = _csv_options(spark, path)
    headings = spark.read.options(**read_options).csv(path).columns
    named = {_column_name(h): F.col(f"`{h}`") for h in reversed(headings)}
    missing = [f.name for f in schema if f.name not in named]
    if missing:
        raise ValueError(f"{path} has no heading for {', '.join(missing)}; it has {', '.join(headings)}")
    # With only some columns parsed, Spark would not count a line's fields.
    options = read_options | {"enforceSchema": "false", "columnPruning": "false", "columnNameOfCorruptRecord": "_line"}
    text = T.StructType([T.StructField(h, T.StringType()) for h in [*headings, "_line"]])
    lines = spark.read.schema(text).options(**options).csv(path)
    # Spark answers no query on the raw line alone, so a field, whatever its text, takes part.
    read = F.coalesce(F.col(f"`{headings[0]}`"), F.lit("")) >= ""
    fitting, unfit = lines.where(read & F.col("_line").isNull()), lines.where(read & F.col("_line").isNotNull())
    typed = [F.nullif(named[f.name], F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema]
    return fitting.select(*typed), unfit.select(F.col("_line").alias("line"))


def read_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw player lines of a delivered CSV file or folder, without those that don't fit its header."""
    return read_delivered_csv(spark, path, PLAYER_FEED)[0]
