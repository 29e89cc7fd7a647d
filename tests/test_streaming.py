"""File streams: files land one by one, the stream stops and resumes, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from pitchlake.operators.keyed import apply_deletes, upsert
from pitchlake.plans.ingest import enrich_players
from pitchlake.plans.merge import (
    DELETE_KEY,
    collapse_files,
    keyed_rows,
    kept_rows,
    read_keyed,
    read_stages,
    staged_by_file,
    store_keyed,
)
from pitchlake.plans.summary import summarize
from pitchlake.schemas import ENRICHED_COLUMNS, IDENTITY, PLAYER_CHANGES, PLAYER_DELETES, PLAYER_FEED
from pitchlake.sources.country_feed import country_rows
from pitchlake.sources.versions import current_folders
from pitchlake.streaming.delivered_files import (
    delete_stream,
    incremental_file_merge,
    merge_delta_stream,
    read_ledger,
    stage_delta_stream,
)

T0 = dt.datetime(2026, 1, 1, 9, 0)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, 0)


@pytest.fixture()
def countries(spark):
    # Made-up country list: one page, three countries.
    body = (
        '[{"code": "AA", "name": "Alba", "countryContinent": "EU"},'
        ' {"code": "BB", "name": "Bora", "countryContinent": "AF"},'
        ' {"code": "CC", "name": "Cora", "countryContinent": "NA"}]'
    )
    return country_rows(spark.createDataFrame([(1, T0, "test", body)], "page_no int, fetched_at timestamp_ntz, source string, body string"))


@pytest.fixture()
def base_path(spark, countries, tmp_path):
    # Made-up player lines.
    lines = spark.createDataFrame(
        [
            (1, "P. One", "20", "Alba", "70", "Club A", "€1M", "€10K", ts(1)),
            (2, "P. Two", "21", "Bora", "71", "Club B", "€2M", "€20K", ts(1)),
            (3, "P. Three", "22", "Cora", "72", "", "€3M", "€30K", ts(1)),
            (4, "P. Four", "23", "Cora", "73", "Club C", "€4M", "€40K", ts(1)),
        ],
        PLAYER_FEED,
    )
    path = str(tmp_path / "keyed")
    store_keyed(spark, keyed_rows(enrich_players(lines, countries)), path)
    return path


def delta(name: str, day: int, rows):
    """Lines of one made-up delta file: (line_no, player_id, nationality, salary, updated day)."""
    return [
        (name, ts(day, 6), line, ts(upd), pid, f"P{pid}", "25", nat, "75", "Club Z", "€1M", salary)
        for line, pid, nat, salary, upd in rows
    ]


DELTAS = [
    ("players_delta_20260105.csv", 5, [(1, 1, "Alba", "€11K", 4), (2, 5, "Bora", "€50K", 4), (3, 1, "Alba", "€12K", 4)]),
    ("players_delta_20260112.csv", 12, [(1, 2, "Bora", "€20K", 11), (2, 3, "Cora", None, 2), (3, 9, "Nowhere", "€1K", 11)]),
    ("players_delta_20260119.csv", 19, [(1, 1, "Alba", "€11K", 18), (2, 2, "Cora", "€25K", 18)]),
    ("players_delta_20260126.csv", 26, [(1, 5, "Bora", "€55K", 25), (2, 3, "Cora", "€30K", 25)]),
]


def land(spark, tmp_path, inbox, name, rows, schema, when: dt.datetime):
    """Write one delivered file into the inbox as a single Parquet file with the given arrival time."""
    out = tmp_path / "landing" / name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(out))
    part = glob.glob(str(out / "part-*.parquet"))[0]
    target = os.path.join(inbox, name + ".parquet")
    shutil.copyfile(part, target)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(target, (stamp, stamp))


def all_rows(spark):
    return spark.createDataFrame([r for name, day, rows in DELTAS for r in delta(name, day, rows)], PLAYER_CHANGES)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.select(*ENRICHED_COLUMNS).collect()), key=repr)


def test_merge_stream_resumes_and_matches_batch(spark, countries, base_path, tmp_path):
    base = read_keyed(spark, base_path)
    kept = kept_rows(enrich_players(all_rows(spark), countries, keep=("file_name", "file_time", "line_no")))
    expected = sorted_rows(upsert(base, collapse_files(kept).select(*ENRICHED_COLUMNS), IDENTITY))

    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    ledger, checkpoint = str(tmp_path / "ledger"), str(tmp_path / "checkpoint")
    for name, day, rows in DELTAS[:2]:
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    merge_delta_stream(spark, inbox, countries, base_path, ledger, checkpoint, max_files_per_trigger=1)
    for name, day, rows in DELTAS[2:]:
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    merge_delta_stream(spark, inbox, countries, base_path, ledger, checkpoint, max_files_per_trigger=1)
    streamed = sorted_rows(read_keyed(spark, base_path))
    assert streamed == expected

    # A rerun without new files leaves the table and the ledger as they are.
    merge_delta_stream(spark, inbox, countries, base_path, ledger, checkpoint)
    assert sorted_rows(read_keyed(spark, base_path)) == streamed
    files = read_ledger(spark, ledger).collect()
    assert sorted(r.file_name for r in files) == sorted(name for name, _, _ in DELTAS)
    assert sorted(r.batch_id for r in files) == [0, 1, 2, 3]

    # A player whose nationality moved continent has a second identity; the old row stays.
    ids = {(r[5], r[3], r[1]) for r in streamed}
    assert ("NA", "CC", 2) in ids and ("AF", "BB", 2) in ids


def test_merge_stream_equals_batch_upsert(spark, countries, base_path, tmp_path):
    base = read_keyed(spark, base_path)
    kept = kept_rows(enrich_players(all_rows(spark), countries, keep=("file_name", "file_time", "line_no")))
    expected = sorted_rows(upsert(base, collapse_files(kept).select(*ENRICHED_COLUMNS), IDENTITY))

    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for name, day, rows in DELTAS:
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    merge_delta_stream(spark, inbox, countries, base_path, str(tmp_path / "ledger"), str(tmp_path / "cp"), max_files_per_trigger=3)
    assert sorted_rows(read_keyed(spark, base_path)) == expected


def test_summary_kept_current_batch_by_batch(spark, countries, base_path, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    summary = str(tmp_path / "summary")
    args = (countries, base_path, str(tmp_path / "ledger"), str(tmp_path / "cp"))
    for name, day, rows in DELTAS[:2]:
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    merge_delta_stream(spark, inbox, *args, max_files_per_trigger=1, summary_path=summary)
    for name, day, rows in DELTAS[2:]:
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    merge_delta_stream(spark, inbox, *args, max_files_per_trigger=1, summary_path=summary)
    stored = spark.read.parquet(summary)
    rebuilt = summarize(read_keyed(spark, base_path))
    assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0


def test_stage_stream_numbers_files_and_compares_with_state_before(spark, countries, base_path, tmp_path):
    base = read_keyed(spark, base_path)
    before = sorted_rows(base)
    changes = all_rows(spark)
    kept = kept_rows(enrich_players(changes, countries, keep=("file_name", "file_time", "line_no")))
    expected = staged_by_file(spark, base, kept, changes.select("file_name", "file_time"))
    want = sorted((tuple(r) for r in expected.collect()), key=repr)

    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    args = (countries, base_path, str(tmp_path / "stages"), str(tmp_path / "log"), str(tmp_path / "ledger"), str(tmp_path / "cp"))
    for name, day, rows in DELTAS[:3]:
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    stage_delta_stream(spark, inbox, *args, max_files_per_trigger=2)
    name, day, rows = DELTAS[3]
    land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    stage_delta_stream(spark, inbox, *args, max_files_per_trigger=2)
    got = sorted((tuple(r) for r in read_stages(spark, str(tmp_path / "stages")).collect()), key=repr)
    assert got == want
    stage_ids = {r[-1] for r in got}
    assert stage_ids <= {1, 2, 3, 4} and 1 in stage_ids
    assert sorted_rows(read_keyed(spark, base_path)) == before


def test_a_late_file_leaves_the_stages_of_other_files_alone(spark, countries, base_path, tmp_path):
    inbox, stages = str(tmp_path / "inbox"), str(tmp_path / "stages")
    os.makedirs(inbox)
    args = (countries, base_path, stages, str(tmp_path / "log"), str(tmp_path / "ledger"), str(tmp_path / "cp"))
    first, late, third = DELTAS[:3]
    for name, day, rows in (first, third):
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(day, 6))
    stage_delta_stream(spark, inbox, *args)
    before = {tuple(r) for r in read_stages(spark, stages).collect()}
    name, day, rows = late
    land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(third[1], 12))
    stage_delta_stream(spark, inbox, *args)
    after = {tuple(r) for r in read_stages(spark, stages).collect()}
    assert before and before <= after
    assert {r[-1] for r in after - before} <= {3}


def test_delete_stream_empties_partitions(spark, base_path, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    first = [("players_delete_20260105.csv", ts(8), 3, "P. Three", "NA"), ("players_delete_20260105.csv", ts(8), 3, "P. Three", "NA")]
    second = [
        ("players_delete_20260112.csv", ts(15), 4, "P. Four", "NA"),
        ("players_delete_20260112.csv", ts(15), 2, "P. Two", "EU"),
        ("players_delete_20260112.csv", ts(15), 99, "Nobody", "EU"),
    ]
    before = read_keyed(spark, base_path)
    ledger, cp = str(tmp_path / "ledger"), str(tmp_path / "cp")
    land(spark, tmp_path, inbox, "players_delete_20260105.csv", first, PLAYER_DELETES, ts(8))
    delete_stream(spark, inbox, base_path, ledger, cp)
    land(spark, tmp_path, inbox, "players_delete_20260112.csv", second, PLAYER_DELETES, ts(15))
    delete_stream(spark, inbox, base_path, ledger, cp)
    delete_stream(spark, inbox, base_path, ledger, cp)
    # Rows read before a switch stay readable.
    expected = apply_deletes(before, spark.createDataFrame(first + second, PLAYER_DELETES), DELETE_KEY)
    assert sorted_rows(read_keyed(spark, base_path)) == sorted_rows(expected)
    assert set(current_folders(spark, base_path)[1]) == {"EU", "AF"}


def test_merge_stream_reads_csv_deliveries_by_header(spark, countries, base_path, tmp_path):
    base = read_keyed(spark, base_path)
    kept = kept_rows(enrich_players(all_rows(spark), countries, keep=("file_name", "file_time", "line_no")))
    expected = sorted_rows(upsert(base, collapse_files(kept).select(*ENRICHED_COLUMNS), IDENTITY))

    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for name, day, rows in DELTAS:
        out = tmp_path / "landing" / name
        df = spark.createDataFrame(delta(name, day, rows), PLAYER_CHANGES)
        df.coalesce(1).write.options(header="true", escape='"', timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(str(out))
        target = os.path.join(inbox, name)
        shutil.copyfile(glob.glob(str(out / "part-*.csv"))[0], target)
        stamp = ts(day, 6).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(target, (stamp, stamp))
    merge_delta_stream(
        spark, inbox, countries, base_path, str(tmp_path / "ledger"), str(tmp_path / "cp"), max_files_per_trigger=2, fmt="csv"
    )
    assert sorted_rows(read_keyed(spark, base_path)) == expected


def test_merge_stream_gives_one_table_whatever_the_order_of_arrival(spark, countries, base_path, tmp_path):
    base = read_keyed(spark, base_path)
    kept = kept_rows(enrich_players(all_rows(spark), countries, keep=("file_name", "file_time", "line_no")))
    expected = sorted_rows(upsert(base, collapse_files(kept).select(*ENRICHED_COLUMNS), IDENTITY))

    inbox, summary = str(tmp_path / "inbox"), str(tmp_path / "summary")
    os.makedirs(inbox)
    # The files land in reverse order and are taken one at a time.
    for n, (name, day, rows) in enumerate(reversed(DELTAS)):
        land(spark, tmp_path, inbox, name, delta(name, day, rows), PLAYER_CHANGES, ts(1 + n))
    merge_delta_stream(
        spark, inbox, countries, base_path, str(tmp_path / "ledger"), str(tmp_path / "cp"), max_files_per_trigger=1, summary_path=summary
    )
    assert sorted_rows(read_keyed(spark, base_path)) == expected
    stored, rebuilt = spark.read.parquet(summary), summarize(read_keyed(spark, base_path))
    assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0


def test_a_job_resumes_from_its_state_folder(spark, data_root, tmp_path):
    state = str(tmp_path / "state")
    first = sorted_rows(incremental_file_merge(spark, f"{data_root}/sf0.001", state=state))
    assert sorted_rows(incremental_file_merge(spark, f"{data_root}/sf0.001", state=state)) == first
    assert {r.batch_id for r in read_ledger(spark, f"{state}/ledger").collect()} == {0}
