"""Report rules on small made-up summaries."""

from __future__ import annotations

from pitchlake.plans.reports import best_bloc_of, per_continent, top_clubs, winners_of_continents
from pitchlake.schemas import SUMMARY


def summary(spark, rows):
    # Made-up summary rows: (continent, country, club, total_value, total_salary).
    return spark.createDataFrame(rows, SUMMARY)


def test_empty_bloc_has_null_total_and_loses(spark):
    got = best_bloc_of(summary(spark, [("EU", "X", "c", 5.0, 1.0), ("AF", "Y", "d", 9.0, 1.0)])).collect()
    assert [(r.continent, r.total_value) for r in got] == [("Europe", 5.0)]
    got = best_bloc_of(summary(spark, [("AF", "Y", "d", 9.0, 1.0)])).collect()
    assert [(r.continent, r.total_value) for r in got] == [("America", None)]


def test_equal_bloc_totals_go_to_america(spark):
    got = best_bloc_of(summary(spark, [("EU", "X", "c", 5.0, 1.0), ("SA", "Y", "d", 2.0, 1.0), ("NA", "Z", "e", 3.0, 1.0)])).collect()
    assert [(r.continent, r.total_value) for r in got] == [("America", 5.0)]


def test_club_leading_overall_need_not_lead_any_continent(spark):
    rows = [
        ("EU", "X", "Spread", 0.0, 6.0),
        ("AF", "Y", "Spread", 0.0, 6.0),
        ("EU", "X", "Local EU", 0.0, 10.0),
        ("AF", "Y", "Local AF", 0.0, 9.0),
    ]
    s = summary(spark, rows)
    overall = [r.club for r in top_clubs(s, 1).collect()]
    assert overall == ["Spread"]
    leaders = winners_of_continents(per_continent(s, "club", 1), "club", 5).collect()
    assert sorted(r.club for r in leaders) == ["Local AF", "Local EU"]


def test_scores_compare_as_numbers(spark, tmp_path):
    from pitchlake.plans.students import max_score_per_year
    from pitchlake.schemas import STUDENT_SCORES

    # Made-up exam lines.
    lines = [(1, "Art", "2008", "99"), (2, "Art", "2008", "100"), (3, "Art", " 2008", " 87"), (4, "Art", "20O8", "50"), (5, "Art", None, None)]
    folder = tmp_path / "tables"
    spark.createDataFrame(lines, STUDENT_SCORES).write.parquet(str(folder / "student_scores.parquet"))
    got = [(r.year, r.top) for r in max_score_per_year(spark, str(folder)).collect()]
    assert got == [(2008, 100), (None, 50)]
