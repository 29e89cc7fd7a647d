"""The transfer market: what players are worth beside their peers, and what clubs gain and lose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pitchlake.operators.history import EVENT_FILE, with_previous
from pitchlake.operators.joins import differs, join_dimension
from pitchlake.operators.keyed import latest_per_key
from pitchlake.plans.ingest import write_enriched
from pitchlake.plans.merge import all_kept_rows, build_base, history, last_deletions, with_source, without_deleted
from pitchlake.plans.timeline import current_view
from pitchlake.schemas import IDENTITY
from pitchlake.session import RunFolder
from pitchlake.sources.files import stage_parquet
from pitchlake.sources.tables import read_table


def group_medians(rows: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Size and exact lower median of each group, as ``peers`` and ``peer_median``.

    Rows are counted per distinct value first, so only as many rows of a group meet as it
    has different values.
    """
    counts = rows.groupBy(*keys, measure).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(measure).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumns({"_up_to": F.sum("_n").over(up_to), "peers": F.sum("_n").over(group)})
    return placed.where(2 * F.col("_up_to") >= F.col("peers")).groupBy(*keys, "peers").agg(F.min(measure).alias("peer_median"))


def player_value_vs_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current player's market value beside the median of players of the same age and score."""
    known = current_view(spark, tables_dir).dropna(subset=["age", "fifa_score", "value_n"])
    players, _ = stage_parquet(spark, known.select(*IDENTITY, "player_name", "club", "age", "fifa_score", "value_n"), "peers")
    compared = join_dimension(players, group_medians(players, ["age", "fifa_score"], "value_n"), ["age", "fifa_score"])
    ratio = F.when(F.col("peer_median") != 0, F.col("value_n").cast("double") / F.col("peer_median").cast("double"))
    return compared.select(*players.columns, "peers", "peer_median", ratio.alias("ratio"))


def club_name(column: str) -> Column:
    """A club without outer white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""), F.lit(""))


def transfers(base: DataFrame, kept: DataFrame) -> DataFrame:
    """Moves between clubs that the change files brought: file, player, old and new club, value.

    A player listed under several countries moves once, with the greatest of the values.
    """
    events = with_previous(history(base, kept), IDENTITY, ("club",)).where(F.col(EVENT_FILE).isNotNull() & F.col("_has_prev"))
    moves = events.select(
        F.col(EVENT_FILE).alias("file_name"), "player_id", club_name("prev_club").alias("old_club"), club_name("club").alias("new_club"), "value_n"
    )
    moves = moves.where(differs(F.col("old_club"), F.col("new_club")))
    return moves.groupBy("file_name", "player_id", "old_club", "new_club").agg(F.max("value_n").alias("value_n"))


def club_transfer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players and market value that each club gained and lost through the change files."""
    moves = transfers(build_base(spark, tables_dir), all_kept_rows(spark, tables_dir))
    # Both sides of a move in one pass.
    sides = F.array(*[F.struct(F.col(c).alias("club"), F.lit(came).alias("came")) for c, came in (("new_club", True), ("old_club", False))])
    booked = moves.select(F.inline(sides), "value_n").where(F.col("club").isNotNull())

    def total(came: Column) -> Column:
        return F.coalesce(F.sum(F.when(came, F.col("value_n"))).cast("double"), F.lit(0.0))

    came, left = F.col("came"), ~F.col("came")
    return booked.groupBy("club").agg(
        F.count_if(came).alias("arrivals"), F.count_if(left).alias("departures"), total(came).alias("value_in"), total(left).alias("value_out")
    )


def one_row_per_player(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store each player once, under the newest nationality, and return the stored rows.

    Only a player's last change counts, whatever the country; a player deleted from that
    continent since then is left out.
    """
    base = with_source(build_base(spark, tables_dir)).withColumn("line_no", F.lit(None).cast("bigint"))
    newest = [F.desc_nulls_last(c) for c in ("file_time", "file_name", "last_update_time", "line_no")]
    changes = base.unionByName(all_kept_rows(spark, tables_dir).select(*base.columns))
    last = latest_per_key(changes, ["player_id"], [*newest, F.asc("continent"), F.asc("country_code")])
    present = without_deleted(last, last_deletions(read_table(spark, tables_dir, "player_deletes")))
    return write_enriched(spark, present, target or RunFolder(spark, "one-row").path("players"))
