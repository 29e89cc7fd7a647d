"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitchlake.plans import ingest, reports


def test_distinct_players_per_club_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = {r.club: r.players_est for r in reports.approx_distinct_players_per_club(spark, tables).collect()}
    enriched = ingest.enriched_players(spark, tables)
    exact = {
        r.club: (r.players, r.rows)
        for r in enriched.groupBy("club").agg(F.countDistinct("player_id").alias("players"), F.count(F.lit(1)).alias("rows")).collect()
    }
    assert set(est) == set(exact)
    close = sum(1 for club, (players, _) in exact.items() if abs(est[club] - players) <= 0.1 * players)
    assert close >= 0.95 * len(exact)
    assert all(1 <= est[club] <= rows for club, (_, rows) in exact.items())


def test_salary_quantiles_are_occurring_values_near_the_exact_rank(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.continent: r for r in reports.approx_salary_quantiles_by_continent(spark, tables).collect()}
    salaries = ingest.enriched_players(spark, tables).where(F.col("salary_n").isNotNull())
    by_continent: dict[str, list] = {}
    for r in salaries.select("continent", "salary_n").collect():
        by_continent.setdefault(r.continent, []).append(r.salary_n)
    assert set(got) == set(by_continent)
    for continent, values in by_continent.items():
        xs = sorted(values)
        n = len(xs)
        slack = max(1, math.floor(0.01 * n))
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            answer = getattr(got[continent], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == answer]
            assert ranks, (continent, name)
            assert min(abs(i - target) for i in ranks) <= slack, (continent, name)
