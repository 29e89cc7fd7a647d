"""Market and recovery jobs on small made-up rows with the results worked out by hand."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from pitchlake.plans.market import club_transfer_balance, group_medians, one_row_per_player
from pitchlake.plans.recovery import add_missing_countries, recover_unmatched_players, similar_countries
from tests.test_weekly import save_tables, ts


def moved(day: int, player: int, country: str, club: str | None, value: str, line: int = 1):
    return (f"players_delta_202601{day:02}.csv", ts(day), line, ts(day), player, f"P{player}", "25", country, "75", club, value, "€1K")


def test_moves_count_once_and_are_booked_to_both_clubs(spark, tmp_path):
    changes = [
        moved(5, 1, "Alba", " Blues ", "€2M"),
        moved(5, 2, "Alba", "Reds ", "€9M"),  # the same club
        moved(5, 3, "Alba", None, "n/a"),  # leaves for no club, without a value
        moved(5, 9, "Alba", "Blues", "€7M"),  # a new player is no move
        moved(12, 1, "Alba", "Reds", "€3M"),  # comes back
        moved(12, 3, "Alba", "Blues", "€4M"),
    ]
    tables = save_tables(spark, tmp_path, changes, [])
    # Alba is listed under a second code as well, so each of its players has two identities.
    page = spark.read.parquet(f"{tables}/country_feed.parquet")
    twice = page.withColumn("body", F.lit('[{"code": "AA", "name": "Alba", "countryContinent": "EU"}, {"code": "AB", "name": "Alba", "countryContinent": "EU"}]'))
    twice.write.parquet(f"{tables}/countries")
    spark.read.parquet(f"{tables}/countries").write.mode("overwrite").parquet(f"{tables}/country_feed.parquet")
    got = {tuple(r) for r in club_transfer_balance(spark, tables).collect()}
    assert got == {("Blues", 2, 1, 6_000_000.0, 3_000_000.0), ("Reds", 1, 2, 3_000_000.0, 2_000_000.0)}
    stored = one_row_per_player(spark, tables).collect()
    assert sorted((r.player_id, r.country_code) for r in stored) == [(n, "AA") for n in (1, 2, 3, 4, 5, 9)]


def test_medians_of_a_group_that_holds_most_rows(spark):
    draw = random.Random(3)
    rows = [(draw.choice([20, 20, 20, 21, None]), draw.choice([70, 71]), Decimal(draw.randint(0, 40))) for _ in range(3001)]
    groups = {}
    for age, score, value in rows:
        groups.setdefault((age, score), []).append(value)
    want = {(*key, len(v), sorted(v)[(len(v) + 1) // 2 - 1]) for key, v in groups.items()}
    df = spark.createDataFrame(rows, "age int, fifa_score int, value_n decimal(18,2)")
    assert {tuple(r) for r in group_medians(df, ["age", "fifa_score"], "value_n").collect()} == want


def test_nationalities_match_by_spelling_but_not_by_accent_or_inner_space(spark, tmp_path):
    listed = spark.createDataFrame([("Côte Nord", "CN", "AF"), ("Straße", "ST", "EU"), (None, "XX", "EU")], "name string, code string, countryContinent string")
    names = ["Côte Nord", "côte NORD ", "Cote Nord", "Côte  Nord", "STRASSE", "\tStraße", "", None]
    found = similar_countries(spark.createDataFrame([(n,) for n in names * 2], "nationality string"), listed)
    assert {(r.nationality, r.code) for r in found.collect()} == {(names[1], "CN"), ("STRASSE", "ST"), ("\tStraße", "ST")}
    tables = save_tables(spark, tmp_path, [], [])
    feed = spark.read.parquet(f"{tables}/player_feed.parquet")
    odd = feed.withColumn("nationality", F.element_at(F.array(*map(F.lit, ["Alba", "alba ", "CORA", "Nowhere", None])), F.col("player_id").cast("int")))
    odd.write.parquet(f"{tables}/odd/player_feed.parquet")
    spark.read.parquet(f"{tables}/country_feed.parquet").write.parquet(f"{tables}/odd/country_feed.parquet")
    rows = recover_unmatched_players(spark, f"{tables}/odd", str(tmp_path / "unmatched")).collect()
    assert {(r.nationality, r.country_name, r.player_id) for r in rows} == {("alba ", "Alba", 2), ("CORA", "Cora", 3)}
    assert {r.player_id for r in spark.read.parquet(str(tmp_path / "unmatched")).collect()} == {4, 5}
