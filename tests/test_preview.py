"""The preview: only its order columns are fixed, so those are what is checked."""

from __future__ import annotations

import pytest

from pitchlake.plans import ingest, ingest_sql
from tests.twins import assert_same_rows, duckdb_rows

ORDER = ("continent", "country_code", "player_id", "last_update_time", "value")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_takes_the_first_rows_in_the_stated_order(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = [tuple(r[c] for c in ORDER) for r in ingest.preview_players(spark, tables, n=20).collect()]
    order_by = ", ".join(f"{c} ASC NULLS FIRST" for c in ORDER)
    _, expected = duckdb_rows(
        tables, f"{ingest_sql.ENRICHED_PLAYERS_SQL} ORDER BY {order_by} LIMIT 20"
    )
    assert_same_rows(got, [tuple(r[i] for i in (5, 3, 1, 12, 6)) for r in expected], ordered=True)
