"""Run a DuckDB statement over the raw tables and compare results with a Spark job's."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW = ("country_feed", "player_feed", "player_changes", "player_deletes", "student_scores")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 15):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, decimal.Decimal):
        return ("num", float(f"{float(v):.{digits}g}"))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.isoformat())
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False) -> None:
    """Equal as multisets (or sequences), numbers compared with a relative tolerance.

    Doubles summed in a different order differ in their last bits, so rows
    are sorted on a coarse rounding and then compared value by value.
    """
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    if not ordered:

        def coarse(row):
            return repr(tuple(_norm(x[1], 6) if x[0] == "num" else x for x in row))

        left, right = sorted(left, key=coarse), sorted(right, key=coarse)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n sql   {b}"
