"""Apply delivered delta and delete files as they arrive, each exactly once.

Each job is a Structured Streaming file source feeding ``foreachBatch``. The
stream checkpoint records which files were taken, so a restart resumes after
the last committed batch and a rerun without new files changes nothing. Every
write inside a batch is keyed by what the batch holds (its files, its batch
id), so a batch that is replayed after a failure overwrites its own output
instead of adding to it.

A micro-batch may hold several files; they are applied as if one after
another in delivery order (file time, then file name), so the result does not
depend on how many files arrive per trigger. The keyed table remembers which file
each row came from, so a file that lands late never replaces rows
of a file that comes after it in that order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlake.operators.keyed import delete_from_partitions, upsert_partitions
from pitchlake.plans.ingest import countries, enrich_players, enriched_players
from pitchlake.plans.merge import (
    DELETE_KEY,
    effective_changes,
    file_order,
    keyed_rows,
    kept_rows,
    processed_files,
    read_keyed,
    read_stages,
    stage_rows,
    staged_by_file,
    store_keyed,
)
from pitchlake.plans.summary import shift_state, store_summary, summarize, summary_of_state, summary_state
from pitchlake.schemas import ENRICHED, IDENTITY, KEYED, PLAYER_CHANGES, PLAYER_DELETES, SUMMARY
from pitchlake.session import RunFolder, remove_staging
from pitchlake.sources.files import read_if_present, write_parquet
from pitchlake.sources.tables import exact_glob, table_path

LEDGER = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("enriched_rows", T.LongType()),
        T.StructField("identities", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_KEPT = T.StructType(
    ENRICHED.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
    ]
)
SUMMARY_STATE = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("club", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("value_sum", T.DecimalType(38, 2)),
        T.StructField("value_count", T.LongType()),
        T.StructField("salary_sum", T.DecimalType(38, 2)),
        T.StructField("salary_count", T.LongType()),
    ]
)

def file_stream(
    spark: SparkSession, inbox: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the files arriving under ``inbox`` (a folder or a glob), oldest first.

    CSV deliveries are read as text with their header checked against the
    expected column names (a file whose header differs fails instead of being
    read into the wrong columns), then typed by name; unreadable numbers and
    times become null.
    """
    if fmt != "csv":
        reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(inbox)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = (
        spark.readStream.schema(text)
        .format("csv")
        .options(header="true", enforceSchema="false", multiLine="true", escape='"', latestFirst="false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(inbox)
    return lines.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _write_ledger(rows: DataFrame, ledger: str, batch_id: int) -> None:
    # One folder per batch: a replayed batch replaces its own ledger lines.
    write_parquet(rows.coalesce(1), f"{ledger}/batch_id={batch_id}")


def read_ledger(spark: SparkSession, ledger: str, schema: T.StructType = LEDGER) -> DataFrame:
    """Processed files recorded by a stream, one row per file, with the batch that took it."""
    found = read_if_present(spark, ledger, schema)
    return spark.createDataFrame([], schema) if found is None else found


def merge_delta_stream(
    spark: SparkSession,
    inbox: str,
    country_list: DataFrame,
    keyed_path: str,
    ledger: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    summary_path: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Upsert each arriving delta file into the keyed table at ``keyed_path``.

    Per batch: enrich the lines, keep each file's newest line per identity,
    let the last file win across all files taken so far, rewrite the touched
    continent partitions, and record the files in the ledger. With
    ``summary_path`` the summary is kept current after every batch by
    adding the batch's rows to an exact summary state and subtracting the
    rows they replace; only those rows are aggregated, never the whole table.
    """

    def apply(lines: DataFrame, batch_id: int) -> None:
        session = lines.sparkSession
        enriched = enrich_players(lines, country_list, keep=("file_name", "file_time", "line_no"))
        merged, staging = effective_changes(session, enriched, keyed_path)
        state = None
        if summary_path is not None:
            state = _advance_summary_state(session, keyed_path, merged, ledger, summary_path, batch_id)
        upsert_partitions(session, keyed_path, merged, IDENTITY, "continent", KEYED)
        remove_staging(session, staging)
        if summary_path is not None:
            if state is None:
                state = _first_summary_state(session, keyed_path, summary_path, batch_id)
            store_summary(session, summary_of_state(state), summary_path)
        _write_ledger(processed_files(enriched, lines), ledger, batch_id)

    return _run(file_stream(spark, inbox, PLAYER_CHANGES, fmt, max_files_per_trigger), apply, checkpoint)


_STATE_DONE = T.StructType([T.StructField("batch_id", T.LongType())])


def _state_path(summary_path: str, batch_id: int) -> str:
    return f"{summary_path}_state/batch_id={batch_id}"


def _is_done(spark: SparkSession, path: str, batch_id: int = 0) -> bool:
    """Whether the step that writes ``path`` was marked as finished for this batch."""
    marker = read_if_present(spark, f"{path}_done/batch_id={batch_id}", _STATE_DONE)
    return marker is not None and marker.count() > 0


def _mark_done(spark: SparkSession, path: str, batch_id: int = 0) -> None:
    write_parquet(spark.createDataFrame([(batch_id,)], _STATE_DONE), f"{path}_done/batch_id={batch_id}")


def _advance_summary_state(
    spark: SparkSession, keyed_path: str, merged: DataFrame, ledger: str, summary_path: str, batch_id: int
) -> DataFrame | None:
    """The summary state after this batch, computed before the batch's upsert and kept by batch id.

    The rows a batch replaces can only be read before its upsert, so the new
    state is written and marked done first. A replayed batch finds the marker
    and reuses the stored state instead of reading a table it already changed.
    Without an earlier state (the first batch) there is nothing to advance:
    None is returned and the state is taken from the table after the upsert.
    """
    path = _state_path(summary_path, batch_id)
    if not _is_done(spark, f"{summary_path}_state", batch_id):
        previous = read_ledger(spark, ledger).where(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("b")).first()["b"]
        if previous is None:
            return None
        state = spark.read.schema(SUMMARY_STATE).parquet(_state_path(summary_path, previous))
        removed = read_keyed(spark, keyed_path).join(merged.select(*IDENTITY), list(IDENTITY), "left_semi")
        write_parquet(shift_state(state, merged, removed), path)
        _mark_done(spark, f"{summary_path}_state", batch_id)
    return spark.read.schema(SUMMARY_STATE).parquet(path)


def _first_summary_state(spark: SparkSession, keyed_path: str, summary_path: str, batch_id: int) -> DataFrame:
    """The state after the first batch: aggregated from the table once that batch is applied."""
    path = _state_path(summary_path, batch_id)
    write_parquet(summary_state(read_keyed(spark, keyed_path)), path)
    _mark_done(spark, f"{summary_path}_state", batch_id)
    return spark.read.schema(SUMMARY_STATE).parquet(path)


def stage_delta_stream(
    spark: SparkSession,
    inbox: str,
    country_list: DataFrame,
    base_path: str,
    stages_root: str,
    kept_log: str,
    ledger: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Stage each arriving delta file's salary changes under its delivery number.

    The base table is never rewritten. Each file is compared with the state
    before it: the base upserted with all earlier files. Earlier files' kept
    rows are kept in ``kept_log`` (one folder per batch) and only those of the
    identities in the current batch are read back. A batch's files are numbered
    in delivery order after all files recorded before, so a file that arrives late
    takes the next number and never that of another file, also after a restart.
    """

    def apply(lines: DataFrame, batch_id: int) -> None:
        session = lines.sparkSession
        enriched = enrich_players(lines, country_list, keep=("file_name", "file_time", "line_no"))
        # Kept rows come out of a shuffle and feed three steps below.
        kept = kept_rows(enriched).select(*_KEPT.fieldNames()).persist()
        batch_files = lines.select("file_name", "file_time").distinct()
        known = read_ledger(session, ledger).where(F.col("batch_id") < batch_id).select("file_name", "file_time")
        identities = kept.select(*IDENTITY).distinct()
        earlier_log = read_if_present(session, kept_log, T.StructType(_KEPT.fields + [T.StructField("batch", T.LongType())]))
        earlier = (
            spark.createDataFrame([], _KEPT)
            if earlier_log is None
            else earlier_log.where(F.col("batch") < batch_id).drop("batch").join(identities, list(IDENTITY), "left_semi")
        )
        base = read_keyed(session, base_path).join(identities, list(IDENTITY), "left_semi")
        # A file's number is given once: those of earlier batches are never dealt again.
        order = file_order(batch_files, "stage_id")
        numbers = order.withColumn("stage_id", (F.col("stage_id") + known.count()).cast("int"))
        stage_rows(staged_by_file(session, base, earlier.unionByName(kept), batch_files, numbers), stages_root)
        write_parquet(kept, f"{kept_log}/batch={batch_id}")
        _write_ledger(processed_files(enriched, lines), ledger, batch_id)
        kept.unpersist()

    return _run(file_stream(spark, inbox, PLAYER_CHANGES, fmt, max_files_per_trigger), apply, checkpoint)


def delete_stream(
    spark: SparkSession,
    inbox: str,
    keyed_path: str,
    ledger: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Apply each arriving delete file to the keyed table, writing only the continents that lose players.

    A continent whose last player was deleted disappears, and a replayed batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        delete_from_partitions(batch.sparkSession, keyed_path, batch, DELETE_KEY, "continent", KEYED)
        per_file = batch.groupBy("file_name").agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("lines"))
        _write_ledger(per_file, ledger, batch_id)

    return _run(file_stream(spark, inbox, PLAYER_DELETES, fmt, max_files_per_trigger), apply, checkpoint)


def all_stages(spark: SparkSession, stages_root: str) -> DataFrame:
    """All staged rows written so far, with their stage numbers."""
    return read_stages(spark, stages_root)


# ---------------------------------------------------------------- jobs
#
# Each job loads the keyed table and lets the stream take the delivered files of
# ``tables_dir``. The stream's checkpoint, ledger and tables live in the folder
# ``state``: a later call with the same folder goes on where the last one stopped and
# takes new files only. Without it they live in a fresh folder of this call.


def _start(spark: SparkSession, tables_dir: str, job: str, state: str | None) -> tuple[RunFolder, str]:
    run = RunFolder(spark, job)
    if state:
        run.root = state.rstrip("/")
    keyed = run.path("keyed")
    if not _is_done(spark, keyed):
        store_keyed(spark, keyed_rows(enriched_players(spark, tables_dir)), keyed)
        _mark_done(spark, keyed)
    return run, keyed


def incremental_file_merge(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    """Upsert every delivered delta file, once and in order, into the keyed table; return the table."""
    run, keyed = _start(spark, tables_dir, "file_merge", state)
    inbox = exact_glob(table_path(tables_dir, "player_changes"))
    merge_delta_stream(
        spark, inbox, countries(spark, tables_dir), keyed, run.path("ledger"), run.path("checkpoint"), max_files_per_trigger
    )
    return read_keyed(spark, keyed)


def incremental_file_stage(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    """Stage every delivered delta file's salary changes under its delivery number; return all stages."""
    run, keyed = _start(spark, tables_dir, "file_stage", state)
    inbox = exact_glob(table_path(tables_dir, "player_changes"))
    stage_delta_stream(
        spark,
        inbox,
        countries(spark, tables_dir),
        keyed,
        run.path("stages"),
        run.path("kept_log"),
        run.path("ledger"),
        run.path("checkpoint"),
        max_files_per_trigger,
    )
    return all_stages(spark, run.path("stages"))


def stream_deletes(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    """Apply every delivered delete file, once and in order, to the keyed table; return the table."""
    run, keyed = _start(spark, tables_dir, "delete_stream", state)
    inbox = exact_glob(table_path(tables_dir, "player_deletes"))
    delete_stream(spark, inbox, keyed, run.path("ledger"), run.path("checkpoint"), max_files_per_trigger)
    return read_keyed(spark, keyed)


def stream_summary_refresh(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    """Keep the summary current while delta files are merged; return the summary after the last file."""
    run, keyed = _start(spark, tables_dir, "summary_stream", state)
    inbox = exact_glob(table_path(tables_dir, "player_changes"))
    summary_path = run.path("summary")
    merge_delta_stream(
        spark,
        inbox,
        countries(spark, tables_dir),
        keyed,
        run.path("ledger"),
        run.path("checkpoint"),
        max_files_per_trigger,
        summary_path=summary_path,
    )
    stored = read_if_present(spark, summary_path, SUMMARY)
    return stored if stored is not None else store_summary(spark, summarize(read_keyed(spark, keyed)), summary_path)
