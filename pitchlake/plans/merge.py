"""The keyed players table and everything that changes it.

Identity of a player row: (continent, country_code, player_id). A player whose
nationality moves to another continent becomes a second identity.

Two ways to apply a weekly delta file are offered:

- upsert (copy-on-write): the file's newest row per identity replaces the
  stored row; only the touched continent partitions are rewritten;
- staging (merge-on-read): only rows whose salary changed are written to a
  numbered stage, and readers combine the base with the stages.

The event timeline of every identity (:func:`history`) is built here; the
questions asked of it live in :mod:`pitchlake.plans.timeline`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from pitchlake.operators.history import EVENT_FILE, timeline, with_last_delete, with_previous
from pitchlake.operators.joins import changed_rows, differs, join_dimension
from pitchlake.operators.keyed import (
    apply_deletes,
    latest_per_key,
    merge_on_read,
    reject_null_keys,
    upsert_partitions,
)
from pitchlake.plans.ingest import countries, enrich_players, enriched_players
from pitchlake.schemas import COMPARED_COLUMNS, ENRICHED, ENRICHED_COLUMNS, IDENTITY, KEYED, PLAYER_DELETES, SOURCE_COLUMNS
from pitchlake.session import RunFolder, remove_staging
from pitchlake.sources.files import (
    read_if_present,
    read_parquet,
    read_partitioned,
    stage_parquet,
    write_parquet,
    write_partitioned_parquet,
)
from pitchlake.sources.catalog import register_table
from pitchlake.sources.versions import current_folders, read_current, switch_partitions
from pitchlake.sources.tables import read_table

STAGED = T.StructType(ENRICHED.fields + [T.StructField("stage_id", T.IntegerType())])
DELETE_KEY = ("player_id", "continent")
DELETIONS = T.StructType([PLAYER_DELETES["player_id"], PLAYER_DELETES["continent"], T.StructField("deleted_at", T.TimestampNTZType())])

# Ties between rows of one identity in the full player file: newest time, then
# the greatest texts, then the greatest numbers; nulls lowest throughout.
_LOAD_ORDER = ("last_update_time", "salary", "value", "club", "player_name", "country_name", "age", "fifa_score")
# Within one delta file the newest line of an identity wins, then the later line.
_BATCH_ORDER = ("last_update_time", "line_no")


def _newest_first(columns):
    return [F.desc_nulls_last(c) for c in columns]


# ---------------------------------------------------------------- building blocks


def keyed_rows(enriched: DataFrame) -> DataFrame:
    """One row per identity of an enriched player file; rows with a null identity are rejected."""
    return latest_per_key(reject_null_keys(enriched, IDENTITY), IDENTITY, _newest_first(_LOAD_ORDER)).select(*ENRICHED_COLUMNS)


def keyed_salaries(enriched: DataFrame) -> DataFrame:
    """Identity, salary and time of the rows that :func:`keyed_rows` keeps, without shuffling their other columns.

    The first two columns of the load order settle them: rows that tie there have the same salary.
    """
    order = _LOAD_ORDER[:2]
    narrow = reject_null_keys(enriched, IDENTITY).select(*IDENTITY, *order, "salary_n")
    return latest_per_key(narrow, IDENTITY, _newest_first(order)).drop("salary")


def with_source(rows: DataFrame) -> DataFrame:
    """Rows as the keyed table stores them; the file they came from is null where ``rows`` doesn't say."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in KEYED])


def store_keyed(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Create or replace the keyed table at ``path``, partitioned by continent."""
    switch_partitions(spark, path, with_source(rows), "continent")
    return read_keyed(spark, path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return read_current(spark, path, ENRICHED, "continent")


def without_outdated(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` without those whose identity is ``stored`` from a file later in delivery order.

    Stored rows of the full player file name no source and come before every file, so they stay out of the join.
    """
    source = F.struct(*SOURCE_COLUMNS)
    changed = stored.where(" or ".join(f"{c} is not null" for c in SOURCE_COLUMNS))
    latest = changed.select(*IDENTITY, source.alias("_stored"))
    return rows.join(latest, list(IDENTITY), "left").where(F.col("_stored").isNull() | (source >= F.col("_stored"))).drop("_stored")


def last_deletions(deletes: DataFrame) -> DataFrame:
    """When each player was last deleted from each continent."""
    return deletes.groupBy(*DELETE_KEY).agg(F.max("file_time").alias("deleted_at")).select(*DELETIONS.fieldNames())


def without_deleted(rows: DataFrame, deletions: DataFrame) -> DataFrame:
    """Players not deleted since the change file that their row came from; a file of the same time counts as earlier."""
    found = rows.join(deletions, list(DELETE_KEY), "left")
    return found.where(F.col("deleted_at").isNull() | (F.col("file_time") > F.col("deleted_at"))).select(*KEYED.fieldNames())


def effective_changes(spark: SparkSession, enriched_changes: DataFrame, keyed_path: str) -> tuple[DataFrame, RunFolder]:
    """The rows that merging these change files puts into the keyed table, stored once for the steps that read them."""
    newest = with_source(newest_across_files(enriched_changes))
    return stage_parquet(spark, without_outdated(read_current(spark, keyed_path, KEYED, "continent"), newest), "changes")


def enrich_changes(spark: SparkSession, changes: DataFrame, tables_dir: str) -> DataFrame:
    """Delta lines enriched as the ingest does, carrying file name, file time and line number."""
    return enrich_players(changes, countries(spark, tables_dir), keep=("file_name", "file_time", "line_no"))


def kept_rows(enriched_changes: DataFrame) -> DataFrame:
    """Per delta file, the newest line of each identity (the rows a merge applies)."""
    valid = reject_null_keys(enriched_changes, IDENTITY)
    return latest_per_key(valid, ("file_name", *IDENTITY), _newest_first(_BATCH_ORDER))


def collapse_files(kept: DataFrame) -> DataFrame:
    """Combine several files' kept rows as if applied in file order: the last file wins.

    Files are ordered by arrival time, then name.
    """
    order = [F.desc_nulls_last("file_time"), F.desc_nulls_last("file_name")]
    return latest_per_key(kept, IDENTITY, order)


def newest_across_files(enriched_changes: DataFrame) -> DataFrame:
    """The row each identity ends with after applying several files in delivery order.

    Equal to :func:`collapse_files` of :func:`kept_rows`, in one ranking: the
    last file containing the identity wins, and within it the newest line.
    """
    valid = reject_null_keys(enriched_changes, IDENTITY)
    order = ("file_time", "file_name", *_BATCH_ORDER)
    return latest_per_key(valid, IDENTITY, _newest_first(order))


def file_order(files: DataFrame, column: str = "file_no") -> DataFrame:
    """Number delivered files 1, 2, ... by (file_time, file_name).

    ``files`` holds one row per file, so the single-partition window sorts only
    as many rows as files were delivered.
    """
    per_file = files.groupBy("file_name").agg(F.min("file_time").alias("file_time"))
    w = Window.orderBy(F.asc_nulls_last("file_time"), F.asc_nulls_last("file_name"))
    return per_file.select("file_name", F.row_number().over(w).cast("int").alias(column))


def first_file(changes: DataFrame) -> str | None:
    """Name of the first delivered file, by (file_time, file_name); one row reaches the driver."""
    row = changes.agg(F.min(F.struct("file_time", "file_name")).alias("f")).first()
    return row["f"]["file_name"] if row and row["f"] else None


def history(base: DataFrame | None, kept: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """The event timeline of every identity: stored rows (if ``base`` is given), delta rows and delete lines.

    Delete lines stay key-only events (player id and continent); repeated
    lines collapse to one event per file.
    """
    changes = kept.select(*ENRICHED_COLUMNS, "file_name", "file_time")
    dels = None if deletes is None else deletes.select(*DELETE_KEY, "file_name", "file_time").distinct()
    return timeline(None if base is None else base.select(*ENRICHED_COLUMNS), changes, dels)


def touched_identities(players: DataFrame, changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """The identities that change lines bring or delete lines cover, each once.

    Delete lines name no country, so theirs are looked up among the enriched lines of the
    player file. Of all lines only the keys are read: a stored player whose identity isn't here
    is still as loaded and needn't meet the events of others.
    """
    deleted = players.join(deletes.select(*DELETE_KEY).distinct(), list(DELETE_KEY), "left_semi")
    return deleted.select(*IDENTITY).unionByName(changes.select(*IDENTITY)).distinct()


def salary_changes(base: DataFrame, kept: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Delta rows whose identity was already stored and whose salary differs from it.

    The state a file is compared with is the base upserted with all earlier
    files. With ``deletes``, a row that brings a deleted identity back counts as a
    change even if its salary is the same. Carries the previous salary and time as
    ``prev_salary_n`` and ``prev_last_update_time``.

    Of the base, which holds each identity once, only these two columns are read
    (:func:`keyed_salaries` has them), and only for the first change of an identity.
    """
    compared = ("salary_n", "last_update_time")
    stored = base.select(*IDENTITY, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_stored_{c}") for c in compared])
    events = history(None, kept, deletes)
    if deletes is not None:
        events = with_last_delete(events, DELETE_KEY)
    events = with_previous(events, IDENTITY, compared if deletes is None else (*compared, "_last_delete"))
    events = events.join(stored, list(IDENTITY), "left")
    previous = {f"prev_{c}": F.when(F.col("_has_prev"), F.col(f"prev_{c}")).otherwise(F.col(f"_stored_{c}")) for c in compared}
    events = events.withColumns(previous).withColumn("_has_prev", F.col("_has_prev") | F.col("_stored").isNotNull())
    changed = differs(F.col("salary_n"), F.col("prev_salary_n"))
    if deletes is not None:
        changed = changed | differs(F.col("_last_delete"), F.col("prev__last_delete"))
    return events.where(F.col("_has_prev") & changed).drop("_stored", *[f"_stored_{c}" for c in compared])


def stage_rows(staged: DataFrame, root: str) -> None:
    """Write staged rows under ``root/stage_id=<n>``; a rerun replaces the same stages."""
    write_partitioned_parquet(staged.select(*STAGED.fieldNames()), root, "stage_id", mode="overwrite", dynamic=True)


def read_stages(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, STAGED, "stage_id")


def delta_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_changes")


def file_batch(spark: SparkSession, tables_dir: str, file_name: str | None) -> DataFrame:
    changes = delta_lines(spark, tables_dir)
    name = file_name if file_name is not None else first_file(changes)
    return kept_rows(enrich_changes(spark, changes.where(F.col("file_name") == name), tables_dir))


def build_base(spark: SparkSession, tables_dir: str, keyed_path: str | None = None) -> DataFrame:
    """The keyed table stored at ``keyed_path``; without a path, its rows worked out in the plan and not stored."""
    return read_keyed(spark, keyed_path) if keyed_path else keyed_rows(enriched_players(spark, tables_dir))


def base_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What :func:`salary_changes` reads of the rows of :func:`build_base`."""
    return keyed_salaries(enriched_players(spark, tables_dir))


def all_kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_rows(enrich_changes(spark, delta_lines(spark, tables_dir), tables_dir))


def staged_by_file(
    spark: SparkSession, base: DataFrame, kept: DataFrame, files: DataFrame, numbers: DataFrame | None = None
) -> DataFrame:
    """Every file's salary changes, staged under the file's delivery number.

    ``files`` lists every delivered file (file_name, file_time), including
    files none of whose lines matched a country, so numbering never shifts.
    With ``numbers`` (file_name, stage_id) files keep the numbers given there, and
    only those files' changes are kept.
    """
    numbers = file_order(files, "stage_id") if numbers is None else numbers
    changed = salary_changes(base, kept).withColumn("file_name", F.col(EVENT_FILE))
    return join_dimension(changed, numbers, "file_name").select(*STAGED.fieldNames())


# ---------------------------------------------------------------- jobs


def load_keyed_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Create or replace the keyed players table from the full player file."""
    path = target or RunFolder(spark, "keyed").path("keyed")
    return store_keyed(spark, keyed_rows(enriched_players(spark, tables_dir)), path)


def latest_change_per_key(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """One delta file (the first delivered by default) collapsed to its newest line per identity."""
    return file_batch(spark, tables_dir, file_name).select(*ENRICHED_COLUMNS, "line_no", "file_name")


def merge_file_upsert(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Upsert one delta file into a freshly loaded keyed table; return the table after the merge."""
    run = RunFolder(spark, "upsert")
    path = run.path("keyed")
    store_keyed(spark, keyed_rows(enriched_players(spark, tables_dir)), path)
    batch, staging = stage_parquet(spark, with_source(file_batch(spark, tables_dir, file_name)), "changes")
    upsert_partitions(spark, path, batch, IDENTITY, "continent", KEYED)
    remove_staging(spark, staging)
    return read_keyed(spark, path)


def merge_file_staged(
    spark: SparkSession, tables_dir: str, file_name: str | None = None, stage: int = 1
) -> DataFrame:
    """Stage the salary changes of one delta file as stage ``stage``; the keyed table is not touched."""
    run = RunFolder(spark, "staged")
    base = build_base(spark, tables_dir)
    batch = file_batch(spark, tables_dir, file_name).select(*ENRICHED_COLUMNS)
    staged = changed_rows(batch, base, IDENTITY, ["salary_n"]).withColumn("stage_id", F.lit(stage).cast("int"))
    stage_rows(staged, run.path("stages"))
    return read_stages(spark, run.path("stages")).where(F.col("stage_id") == stage)


def changed_rows_any_column(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Rows of one delta file that differ from the stored player in any compared column."""
    base = build_base(spark, tables_dir)
    batch = file_batch(spark, tables_dir, file_name).select(*ENRICHED_COLUMNS)
    return changed_rows(batch, base, IDENTITY, COMPARED_COLUMNS)


def upsert_outcome_counts(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """How one delta file's upsert splits: identities updated, inserted and left untouched."""
    stored = build_base(spark, tables_dir).select(*IDENTITY).withColumn("_stored", F.lit(True))
    batch = file_batch(spark, tables_dir, file_name).select(*IDENTITY).withColumn("_batch", F.lit(True))
    both = stored.join(batch, list(IDENTITY), "full_outer")
    return both.agg(
        F.count(F.when(F.col("_stored") & F.col("_batch"), 1)).alias("updated"),
        F.count(F.when(F.col("_stored").isNull() & F.col("_batch"), 1)).alias("inserted"),
        F.count(F.when(F.col("_stored") & F.col("_batch").isNull(), 1)).alias("untouched"),
    )


def apply_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every player listed in the delete files; the result is a new table version.

    Writing a new version (rather than overwriting partitions in place) is what
    makes a continent whose last row was deleted disappear.
    """
    run = RunFolder(spark, "deletes")
    base = build_base(spark, tables_dir)
    deletes = read_table(spark, tables_dir, "player_deletes")
    return store_keyed(spark, apply_deletes(base, deletes, DELETE_KEY), run.path("keyed_v2"))


def unmatched_delete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete lines that remove nothing, with the reason: unknown player or wrong continent."""
    stored = build_base(spark, tables_dir)
    deletes = read_table(spark, tables_dir, "player_deletes")
    # Keys are looked up once each, however often a line repeats them.
    pairs = stored.groupBy(*DELETE_KEY).agg(F.lit(True).alias("_pair"))
    keys = deletes.select(*DELETE_KEY).distinct().join(pairs, list(DELETE_KEY), "left").where(F.col("_pair").isNull())
    ids = pairs.select("player_id", F.lit(True).alias("_id")).distinct()
    missing = join_dimension(deletes, keys.join(ids, "player_id", "left"), list(DELETE_KEY))
    return missing.select(
        "file_name",
        "file_time",
        "player_id",
        "player_name",
        "continent",
        F.when(F.col("_id").isNull(), "unknown_player").otherwise("wrong_continent").alias("reason"),
    )


def stage_deletes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Record each delete file as a key-only stage, numbered by delivery order."""
    root = target or RunFolder(spark, "delete_stages").path("delete_stages")
    deletes = read_table(spark, tables_dir, "player_deletes")
    numbers = file_order(deletes.select("file_name", "file_time"), "stage_id")
    keys = join_dimension(deletes.select("file_name", *DELETE_KEY), numbers, "file_name")
    staged = keys.select("stage_id", "player_id", "continent").distinct()
    write_partitioned_parquet(staged, root, "stage_id", mode="overwrite", dynamic=True)
    schema = T.StructType(
        [T.StructField("player_id", T.LongType()), T.StructField("continent", T.StringType()), T.StructField("stage_id", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(root).select("stage_id", "player_id", "continent")


def processed_files(enriched_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Per delivered file: its time, its lines, the rows the country join made, the identities among them.

    Rows are counted per (file, identity) first and then per file, two
    aggregations that both combine on the map side.
    """
    lines = changes.groupBy("file_name").agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("lines"))
    per_identity = enriched_changes.groupBy("file_name", *IDENTITY).agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_identity.groupBy("file_name").agg(
        F.sum("_rows").alias("enriched_rows"), F.count(F.lit(1)).alias("identities")
    )
    out = lines.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        "file_time",
        "lines",
        F.coalesce("enriched_rows", F.lit(0)).cast("bigint").alias("enriched_rows"),
        F.coalesce("identities", F.lit(0)).cast("bigint").alias("identities"),
    )


def processed_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of delivered delta files: lines, enriched rows and identities per file."""
    changes = delta_lines(spark, tables_dir)
    return processed_files(enrich_changes(spark, changes, tables_dir), changes)


def incremental_stage_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every delta file's salary changes, each compared with the state before that file."""
    run = RunFolder(spark, "stage_all")
    files = delta_lines(spark, tables_dir).select("file_name", "file_time")
    staged = staged_by_file(spark, base_salaries(spark, tables_dir), all_kept_rows(spark, tables_dir), files)
    root = target or run.path("stages")
    stage_rows(staged, root)
    return read_stages(spark, root)


def compact(spark: SparkSession, base: DataFrame, stages: DataFrame, target: str, retired: str) -> DataFrame:
    """Fold staged rows into the base: each staged identity takes its newest stage's row.

    The new base is written to ``target`` and the folded stage numbers are
    recorded in ``retired`` so that readers of the stages skip them. Each
    compaction adds its own record, named after ``target``, and leaves earlier
    ones alone; rerunning it writes the same table and record.
    """
    folded = merge_on_read(base.select(*ENRICHED_COLUMNS), stages, IDENTITY)
    table = store_keyed(spark, folded, target)
    record = stages.select("stage_id").distinct().withColumn("base_path", F.lit(target))
    name = hashlib.sha256(target.encode()).hexdigest()[:16]
    write_parquet(record.coalesce(1), f"{retired}/compaction={name}")
    return table


def active_stages(spark: SparkSession, stages_root: str, retired: str) -> DataFrame:
    """Stages not yet folded into a base."""
    schema = T.StructType([T.StructField("stage_id", T.IntegerType()), T.StructField("base_path", T.StringType())])
    done = read_if_present(spark, retired, schema)
    stages = read_stages(spark, stages_root)
    return stages if done is None else stages.join(done.select("stage_id"), "stage_id", "left_anti")


def compact_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every delta file's salary changes, then fold them into a fresh base table."""
    run = RunFolder(spark, "compact")
    base = build_base(spark, tables_dir)
    files = delta_lines(spark, tables_dir).select("file_name", "file_time")
    stage_rows(staged_by_file(spark, base_salaries(spark, tables_dir), all_kept_rows(spark, tables_dir), files), run.path("stages"))
    return compact(spark, base, read_stages(spark, run.path("stages")), run.path("keyed_v2"), run.path("retired"))


def merge_pending_files(
    spark: SparkSession, tables_dir: str, keyed_path: str, ledger_path: str, initialize: bool = True
) -> DataFrame:
    """The service entry point: optionally rebuild the keyed table, then merge pending delta files.

    Files already in the ledger are skipped, so a rerun applies nothing twice.
    Pending files are applied together as if one after another in delivery
    order (the last file containing an identity wins, also against files merged
    before), the touched partitions are written once, and the files are recorded
    in the ledger.
    """
    if initialize:
        store_keyed(spark, keyed_rows(enriched_players(spark, tables_dir)), keyed_path)
    changes = delta_lines(spark, tables_dir)
    ledger_schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("file_time", T.TimestampNTZType()),
            T.StructField("lines", T.LongType()),
            T.StructField("enriched_rows", T.LongType()),
            T.StructField("identities", T.LongType()),
        ]
    )
    done = None if initialize else read_if_present(spark, ledger_path, ledger_schema)
    pending = changes if done is None else changes.join(done.select("file_name"), "file_name", "left_anti")
    enriched = enrich_changes(spark, pending, tables_dir)
    batch, staging = effective_changes(spark, enriched, keyed_path)
    upsert_partitions(spark, keyed_path, batch, IDENTITY, "continent", KEYED)
    remove_staging(spark, staging)
    mode = "overwrite" if initialize else "append"
    write_parquet(processed_files(enriched, pending), ledger_path, mode=mode)
    return read_keyed(spark, keyed_path)


def initialize_then_merge(
    spark: SparkSession,
    tables_dir: str,
    initialize: bool = True,
    keyed_path: str | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Build the keyed table, merge every delta file in delivery order, record the files.

    With ``initialize=False`` the table stored at ``keyed_path`` is kept, and only
    files that the ledger at ``ledger_path`` doesn't list are merged into it.
    """
    if not initialize and not (keyed_path and ledger_path):
        raise ValueError("merging into an existing table needs its keyed_path and ledger_path")
    run = RunFolder(spark, "service")
    keyed_path, ledger_path = keyed_path or run.path("keyed"), ledger_path or run.path("ledger")
    return merge_pending_files(spark, tables_dir, keyed_path, ledger_path, initialize)


def register_keyed_table(spark: SparkSession, tables_dir: str, name: str = "keyed_players") -> DataFrame:
    """Load the keyed table, register it by name with all partitions, and read it through the name."""
    path = RunFolder(spark, "registered").path("keyed")
    store_keyed(spark, keyed_rows(enriched_players(spark, tables_dir)), path)
    folders = {value: f"{path}/{folder}/continent={value}" for value, folder in current_folders(spark, path)[1].items()}
    return register_table(spark, name, path, ENRICHED, "continent", folders)


def staged_read_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the keyed table through its salary stages without compacting them.

    Every delta file's salary changes are staged under the file's delivery
    number; readers combine the base (stage 0) with all stages, the newest
    stage of each identity winning. The base files are never rewritten.
    Stages hold changes of known players only: a player whom a delta file
    brings for the first time appears once a later file changes the salary.
    """
    run = RunFolder(spark, "read_view")
    base = build_base(spark, tables_dir)
    files = delta_lines(spark, tables_dir).select("file_name", "file_time")
    stage_rows(staged_by_file(spark, base_salaries(spark, tables_dir), all_kept_rows(spark, tables_dir), files), run.path("stages"))
    return merge_on_read(base, read_stages(spark, run.path("stages")), IDENTITY)


def staged_read_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged read view with delete files as key-only tombstone stages.

    Delta and delete files are numbered together by delivery (file time, a
    delta before a delete at the same time, then file name). Salary stages
    come from the delta files as in :func:`staged_read_view`; each delete
    file stages its (player id, continent) keys. Readers take the newest
    stage of each identity unless a later delete stage covers it. A player who
    is deleted and delivered again is staged again, whatever the salary.
    """
    base = build_base(spark, tables_dir)
    deletes = read_table(spark, tables_dir, "player_deletes")
    files = (
        delta_lines(spark, tables_dir)
        .select("file_name", "file_time", F.lit(0).alias("kind"))
        .unionByName(deletes.select("file_name", "file_time", F.lit(1).alias("kind")))
        .groupBy("file_name", "kind")
        .agg(F.min("file_time").alias("file_time"))
    )
    order = Window.orderBy(F.asc_nulls_last("file_time"), "kind", F.asc_nulls_last("file_name"))
    numbers = files.select("file_name", "kind", F.row_number().over(order).cast("int").alias("stage_id"))
    # A file arrives once: all its lines take the time that it is numbered by.
    times = files.where(F.col("kind") == 1).select("file_name", "file_time")
    deletes = join_dimension(deletes.drop("file_time"), times, "file_name")
    changed = salary_changes(base_salaries(spark, tables_dir), all_kept_rows(spark, tables_dir), deletes).withColumn("file_name", F.col(EVENT_FILE))
    salary_stages = join_dimension(changed, numbers.where(F.col("kind") == 0).drop("kind"), "file_name")
    delete_stages = join_dimension(
        deletes.select("file_name", *DELETE_KEY), numbers.where(F.col("kind") == 1).drop("kind"), "file_name"
    ).select(*DELETE_KEY, "stage_id").distinct()
    return merge_on_read(
        base, salary_stages.select(*STAGED.fieldNames()), IDENTITY, delete_stages=delete_stages, delete_keys=DELETE_KEY
    )
