"""Event timelines per key: stored rows, later changes and deletes in one ordered history.

The keyed table is time zero, each delivered change file adds the rows it
brings at the file's time, and each delete file adds key-only delete events.
Everything the merge jobs ask about a history -- the state as of now, the
version intervals, the value each change replaced -- is a window over the
events of one key, computed in one shuffle for all files at once instead of
replaying files one by one.

A key has at most one event per delivered file (batches are collapsed before
they enter the timeline), so the events of any key are bounded by the number of
files, however skewed the data is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

EVENT_TIME = "_event_time"
EVENT_FILE = "_event_file"
EVENT_KIND = "_event_kind"  # 0 = a row (stored or changed), 1 = a delete
DELETED = "_deleted"


def timeline(
    base: DataFrame | None,
    changes: DataFrame,
    deletes: DataFrame | None = None,
    time: str = "file_time",
    file: str = "file_name",
) -> DataFrame:
    """Union the stored rows (time zero), change rows and delete events.

    ``changes`` has the columns of ``base`` plus ``time`` and ``file``;
    ``deletes`` has the columns of the delete key plus ``time`` and ``file``.
    Columns absent from an input are null in its events. Without a ``base`` the
    timeline holds the changes and deletes only.
    """
    cols = [c for c in changes.columns if c not in (time, file)] if base is None else base.columns
    stored = [] if base is None else [
        base.select(
            *cols,
            F.lit(None).cast(T.TimestampNTZType()).alias(EVENT_TIME),
            F.lit(None).cast(T.StringType()).alias(EVENT_FILE),
            F.lit(0).alias(EVENT_KIND),
        )
    ]
    parts = [
        *stored,
        changes.select(
            *cols,
            F.col(time).alias(EVENT_TIME),
            F.col(file).alias(EVENT_FILE),
            F.lit(0).alias(EVENT_KIND),
        ),
    ]
    if deletes is not None:
        parts.append(
            deletes.select(
                *[F.col(c) if c in deletes.columns else F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in cols],
                F.col(time).alias(EVENT_TIME),
                F.col(file).alias(EVENT_FILE),
                F.lit(1).alias(EVENT_KIND),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(DELETED, F.col(EVENT_KIND) == 1)


def _order(ascending: bool) -> list[Column]:
    # Time zero first; at equal times a change comes before a delete, and
    # changes at equal times follow their file names.
    if ascending:
        return [F.asc_nulls_first(EVENT_TIME), F.asc(EVENT_KIND), F.asc_nulls_first(EVENT_FILE)]
    return [F.desc_nulls_last(EVENT_TIME), F.desc(EVENT_KIND), F.desc_nulls_last(EVENT_FILE)]


def _internal(df: DataFrame) -> DataFrame:
    return df.drop(EVENT_TIME, EVENT_FILE, EVENT_KIND, DELETED)


def _with_order(events: DataFrame) -> DataFrame:
    # Struct order: time zero (null) first, then time, a change before a
    # delete at equal times, then the file name.
    return events.withColumn("_order", F.struct(EVENT_TIME, EVENT_KIND, EVENT_FILE))


def state_as_of_now(events: DataFrame, keys: Sequence[str], delete_keys: Sequence[str] | None = None) -> DataFrame:
    """Per key, the values of its latest event; keys whose latest event is a delete are absent.

    Delete events name only ``delete_keys`` (a subset of ``keys``, such as
    player id and continent) and remove every key they cover. All
    events are shuffled once by ``delete_keys``; that partitioning also
    clusters the finer ``keys``, so the per-key ranking needs no second
    shuffle, and no join expands deletes to keys.
    """
    group = list(delete_keys or keys)
    ordered = _with_order(events)
    last_delete = F.max(F.when(F.col(DELETED), F.col("_order"))).over(Window.partitionBy(*group))
    rows = ordered.withColumn("_last_delete", last_delete).where(~F.col(DELETED))
    w = Window.partitionBy(*keys).orderBy(F.desc("_order"))
    latest = rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    alive = latest.where(F.col("_last_delete").isNull() | (F.col("_order") > F.col("_last_delete")))
    return _internal(alive.drop("_pick", "_order", "_last_delete"))


def net_changes(events: DataFrame, keys: Sequence[str], delete_keys: Sequence[str], since: datetime | None) -> DataFrame:
    """Keys whose values now differ from those at ``since`` (null: time zero), marked in ``change``.

    Both states are worked out in one pass over the events. An insert or update has the
    values of now, a delete those of then; null equals null.
    """
    columns = [c for c in events.columns if c not in (EVENT_TIME, EVENT_FILE, EVENT_KIND, DELETED)]
    by_then = F.col(EVENT_TIME).isNull()
    if since is not None:
        by_then = by_then | (F.col(EVENT_TIME) <= F.lit(since).cast(T.TimestampNTZType()))
    covering, ordered = Window.partitionBy(*delete_keys), _with_order(events).withColumn("_by_then", by_then)
    rows = ordered.withColumns(
        {
            "_deleted_now": F.max(F.when(F.col(DELETED), F.col("_order"))).over(covering),
            "_deleted_then": F.max(F.when(F.col(DELETED) & F.col("_by_then"), F.col("_order"))).over(covering),
        }
    ).where(~F.col(DELETED))
    newest = F.struct("_order", F.struct(*columns).alias("row"))
    states = rows.groupBy(*keys).agg(
        F.max(newest).alias("_now"),
        F.max(F.when(F.col("_by_then"), newest)).alias("_then"),
        F.max("_deleted_now").alias("_deleted_now"),
        F.max("_deleted_then").alias("_deleted_then"),
    )

    def alive(state: str) -> Column:
        deleted = F.col(f"_deleted_{state}")
        return F.when(deleted.isNull() | (F.col(f"_{state}._order") > deleted), F.col(f"_{state}.row"))

    pairs = states.select(alive("now").alias("_new"), alive("then").alias("_old")).where(~F.col("_new").eqNullSafe(F.col("_old")))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return pairs.select(change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select("change", "_row.*")


def versions(
    events: DataFrame,
    keys: Sequence[str],
    delete_keys: Sequence[str] | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """One row per row event, valid from its time until the key's next event (deletes included).

    The next event is the earlier of the key's next row event and the next
    delete covering it, found in the same single shuffle by ``delete_keys``.
    """
    group = list(delete_keys or keys)
    ordered = _with_order(events)
    after = Window.partitionBy(*group).orderBy("_order").rowsBetween(1, Window.unboundedFollowing)
    next_delete = F.first(F.when(F.col(DELETED), F.col(EVENT_TIME)), ignorenulls=True).over(after)
    rows = ordered.withColumn("_next_delete", next_delete).where(~F.col(DELETED))
    per_key = Window.partitionBy(*keys).orderBy("_order")
    out = rows.withColumn(valid_to, F.least(F.lead(EVENT_TIME).over(per_key), F.col("_next_delete")))
    out = out.withColumn(valid_from, F.col(EVENT_TIME))
    return _internal(out.drop("_order", "_next_delete"))


def with_last_delete(events: DataFrame, delete_keys: Sequence[str], column: str = "_last_delete") -> DataFrame:
    """Row events only, each with the place of the last delete before it that covers its key (null: none)."""
    before = Window.partitionBy(*delete_keys).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    ordered = _with_order(events).withColumn(column, F.max(F.when(F.col(DELETED), F.col("_order"))).over(before))
    return ordered.where(~F.col(DELETED)).drop("_order")


def with_previous(events: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Each event with the named columns of the key's previous event and ``_has_prev``.

    Only row events should be passed in (no deletes). The time and file of
    each event stay available as ``_event_time`` and ``_event_file``.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(ascending=True))
    out = events.withColumn("_has_prev", F.lag(F.lit(True), 1, False).over(w))
    for c in columns:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    return out
