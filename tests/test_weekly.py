"""The weekly cycle on a small made-up history: files land in any order, runs stop and go on."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pitchlake.plans.merge import initialize_then_merge
from pitchlake.schemas import PLAYER_CHANGES, PLAYER_DELETES, PLAYER_FEED
from tests.test_streaming import land


def ts(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def change(day: int, player: int, country: str, salary: str, line: int = 1):
    return (f"players_delta_202601{day:02}.csv", ts(day), line, ts(day), player, f"P{player}", "25", country, "75", "Reds", "€1M", salary)


def delete(day: int, player: int, continent: str = "EU"):
    return (f"players_delete_202601{day:02}.csv", ts(day), player, f"P{player}", continent)


CHANGES = [
    change(5, 1, "Alba", "€5K"),
    change(5, 2, "Alba", "€6K", 2),  # deleted on day 7 and never seen again
    change(5, 6, "Alba", "€7K", 3),  # known from this file only
    change(12, 1, "Alba", "€12K"),
    change(12, 3, "Alba", "€10K", 2),  # comes back after the delete of day 7
    change(12, 4, "Cora", "€11K", 3),  # a second identity in another continent
]
DELETES = [delete(7, 2), delete(7, 3), delete(7, 3), delete(7, 9), delete(14, 5), delete(14, 1, "NA")]


# Made-up odd rows: lines that come twice, without a player, a continent or amounts, and of an unknown country.
ODD_PLAYERS = [
    (1, "P1", "20", "Alba", "70", "Reds", "€1M", "€10K", ts(1)),
    (7, None, None, "Alba", None, "", None, None, None),
    (None, "P0", "20", "Alba", "70", "Reds", "€1M", "€10K", ts(1)),
    (8, "P8", "20", "Nowhere", "70", "Reds", "€1M", "€10K", ts(1)),
]
ODD_CHANGES = [change(12, 1, "Alba", "€12K"), change(13, None, "Alba", "€1K"), change(13, 4, "Alba", None, 2), change(13, 8, "Nowhere", "€1K", 3)]
ODD_DELETES = [delete(8, None), delete(8, 7, None), delete(14, 5)]


def save_tables(spark, root, changes, deletes, more_players=()):
    countries = [{"code": "AA", "name": "Alba", "countryContinent": "EU"}, {"code": "CC", "name": "Cora", "countryContinent": "NA"}]
    players = [(n, f"P{n}", "20", "Alba", "70", "Reds", "€1M", "€10K", ts(1)) for n in range(1, 6)] + list(more_players)
    for name, rows, schema in (
        ("country_feed", [(1, ts(1), "test", json.dumps(countries))], "page_no int, fetched_at timestamp_ntz, source string, body string"),
        ("player_feed", players, PLAYER_FEED),
        ("player_changes", changes, PLAYER_CHANGES),
        ("player_deletes", deletes, PLAYER_DELETES),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return save_tables(spark, tmp_path_factory.mktemp("weekly"), CHANGES, DELETES)


def salaries(df):
    return sorted((r.continent, r.player_id, r.salary) for r in df.collect())


def test_a_late_older_file_does_not_replace_newer_rows(spark, tables, tmp_path):
    paths = {"keyed_path": str(tmp_path / "keyed"), "ledger_path": str(tmp_path / "ledger")}
    newer = save_tables(spark, tmp_path / "newer", [c for c in CHANGES if c[1] == ts(12)], DELETES)
    initialize_then_merge(spark, newer, **paths)
    merged = initialize_then_merge(spark, tables, initialize=False, **paths)
    assert ("EU", 1, "€12K") in salaries(merged) and ("EU", 2, "€6K") in salaries(merged)
