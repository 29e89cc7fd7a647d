"""The raw input tables, read from a folder with one Parquet dataset per table."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas import RAW_TABLES

INPUT_PARTITIONS = "spark.pitchlake.inputPartitions"
# Tables that grow with the data set; the country list has a fixed size.
GROWING_TABLES = frozenset({"player_feed", "player_changes", "player_deletes", "student_scores"})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Deal a scan into as many partitions as the setting ``spark.pitchlake.inputPartitions`` names.

    Without the setting a scan keeps its own splits and no shuffle is added. It helps
    where a delivery is one small file, whose rows would all be worked on by one core.
    """
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema.

    Text columns stay text (age, score and money are parsed by the jobs), and
    the scan is a plain Parquet relation, so Catalyst prunes columns and pushes
    filters into it.
    """
    df = spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))
    return spread(spark, df) if name in GROWING_TABLES else df


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    A file stream watches a folder or a glob; this lets one watch a single
    delivered table file, which a plain file path does not allow.
    """
    return f"{path[:-1]}[{path[-1]}]"
