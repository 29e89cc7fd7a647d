"""Small made-up delivery histories with the rows expected of the jobs over them."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitchlake.plans.merge import staged_read_with_deletes
from pitchlake.plans.reports import top_countries_by_salary
from pitchlake.plans.summary import prepare_summary
from pitchlake.schemas import PLAYER_CHANGES, PLAYER_DELETES, PLAYER_FEED


def ts(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def change(day: int, player: int, country: str, club: str, salary: str):
    return (f"players_delta_202601{day:02}.csv", ts(day), player, ts(day), player, f"P{player}", "25", country, "75", club, "€1M", salary)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    countries = [{"code": "AA", "name": "Alba", "countryContinent": "EU"}, {"code": "CC", "name": "Cora", "countryContinent": "NA"}]
    page = "page_no int, fetched_at timestamp_ntz, source string, body string"
    players = [(n, f"P{n}", "20", "Alba", "70", "Reds", "€1M", "€10K", ts(1)) for n in (1, 2, 3)]
    changes = [
        change(5, 1, "Cora", "Blues", "€10K"),  # moves to another continent
        change(5, 2, "Alba", "Reds", "€10K"),  # repeats what is stored
        change(12, 1, "Cora", "Blues", "€10K"),  # repeats the move
        change(12, 3, "Alba", "Reds", "€10K"),  # comes back after the delete, with the same salary
    ]
    deletes = [("players_delete_20260107.csv", ts(7), n, f"P{n}", "EU") for n in (2, 3)]
    for name, rows, schema in (
        ("country_feed", [(1, ts(1), "test", json.dumps(countries))], page),
        ("player_feed", players, PLAYER_FEED),
        ("player_changes", changes, PLAYER_CHANGES),
        ("player_deletes", deletes, PLAYER_DELETES),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_player_delivered_again_after_a_delete_is_read(spark, tables):
    # Player 1 was never deleted, 2 was and stayed away, 3 was and came back.
    assert sorted(r.player_id for r in staged_read_with_deletes(spark, tables).collect()) == [1, 3]


def test_a_report_reads_the_stored_summary_and_replaces_the_last_report(spark, tables, tmp_path):
    summary, target = str(tmp_path / "summary"), str(tmp_path / "report")
    prepare_summary(spark, tables, summary)
    for k in (3, 1):
        top_countries_by_salary(spark, tables, k, summary_path=summary, target=target)
    assert [r.country_name for r in spark.read.parquet(target).collect()] == ["Alba"]
