"""Delivered player CSV files: headings in any order, odd text, lines that don't fit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from pitchlake.plans.ingest import ingest_player_csv
from pitchlake.schemas import PLAYER_FEED
from pitchlake.sources.files import read_delivered_csv

HEADER = "Club,player_id,Fifa Score,name,age,Nationality,Value,Salary,last_update_time,Shirt"


def written(tmp_path, *lines: str, header: str = HEADER) -> str:
    path = tmp_path / "players.csv"
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8", newline="")
    return str(path)


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame([("Alba", "AA", "EU"), ("Cora", "CC", "NA")], "name string, code string, countryContinent string")


def test_fields_follow_their_headings_and_keep_their_text(spark, tmp_path):
    path = written(
        tmp_path,
        '" A, ""B""\r\nC ",7,80,NA,20,null,€1M,,2026-01-02T03:04:05.123456,9',
        ',8,"", x ,2O,Alba,"",€1K,soon,',
        ',8,"", x ,2O,Alba,"",€1K,soon,',
    )
    lines, unfit = read_delivered_csv(spark, path, PLAYER_FEED)
    odd = (8, " x ", "2O", "Alba", None, None, None, "€1K", None)
    time = dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    assert [tuple(r) for r in lines.collect()] == [(7, "NA", "20", "null", "80", ' A, "B"\r\nC ', "€1M", None, time), odd, odd]
    assert unfit.count() == 0 and lines.where("player_id = 8").select("name").count() == 2


def test_ragged_lines_are_set_aside(spark, tmp_path, countries):
    good = "Reds,1,80,P1,20,Alba,€1M,€1K,2026-01-02T00:00:00,9"
    path = written(tmp_path, good, "Reds,2,80,P2", good + ",more", good.replace("Alba", "Cora"))
    target, misfits = str(tmp_path / "players"), str(tmp_path / "misfits")
    stored = ingest_player_csv(spark, path, countries, target, misfits)
    assert sorted((r.continent, r.player_id, r.fifa_score) for r in stored.collect()) == [("EU", 1, 80), ("NA", 1, 80)]
    assert sorted(r.line for r in spark.read.parquet(misfits).collect()) == [good + ",more", "Reds,2,80,P2"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest_player_csv(spark, path, countries, target, misfits)
    assert ingest_player_csv(spark, path, countries, target, misfits, mode="overwrite").count() == 2


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, tmp_path, end):
    path = tmp_path / "players.csv"
    lines = [f'"Reds, ""{i}""",{i},80, P ,20,Alba,€1M,,2026-01-02T00:00:00,9' for i in range(2000)]
    path.write_text(end.join([HEADER, *lines, "Reds,1", ""]), encoding="utf-8", newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read, unfit = read_delivered_csv(spark, str(path), PLAYER_FEED)
        assert read.rdd.getNumPartitions() > 4
        found = sorted((r.player_id, r.club, r.name, r.salary) for r in read.collect())
        assert [r.line for r in unfit.collect()] == ["Reds,1"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [(i, f'Reds, "{i}"', " P ", None) for i in range(2000)]


@pytest.mark.parametrize("club", ['"A\nB"', '"A\rB"', "A\rB", 'A"B', '"A\n\n""B"""'])
def test_text_that_spans_lines_or_holds_bare_quotes_survives(spark, tmp_path, club):
    path = written(tmp_path, "Reds,1,80,P1,20,Alba,,,,", f'{club},2,80,"P\n2",20,Alba,,,,', f"{club},3,80,P3,20,Alba,,,,")
    read, unfit = read_delivered_csv(spark, path, PLAYER_FEED)
    text = club[1:-1].replace('""', '"') if club.startswith('"') else club
    assert sorted((r.player_id, r.club, r.name) for r in read.collect()) == [(1, "Reds", "P1"), (2, text, "P\n2"), (3, text, "P3")]
    assert unfit.count() == 0


def test_a_missing_heading_is_refused(spark, tmp_path, countries):
    path = written(tmp_path, "1,P1", header="player_id,name")
    with pytest.raises(ValueError, match="no heading for age, nationality, fifa_score"):
        ingest_player_csv(spark, path, countries, str(tmp_path / "players"), str(tmp_path / "misfits"))
