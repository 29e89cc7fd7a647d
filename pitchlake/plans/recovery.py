"""Players whom the ingest drops: their nationality is spelt a little differently, or its country isn't listed."""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from pitchlake.operators.history import state_as_of_now
from pitchlake.operators.joins import join_dimension
from pitchlake.plans.ingest import countries, enrich_players
from pitchlake.plans.merge import DELETE_KEY, delta_lines, history, kept_rows, keyed_rows, store_keyed, touched_identities
from pitchlake.schemas import COUNTRY_ROWS, ENRICHED_COLUMNS, IDENTITY
from pitchlake.session import RunFolder
from pitchlake.sources.files import read_if_present, write_parquet
from pitchlake.sources.tables import read_table

# Countries to add by default: code, name and continent.
MISSING_COUNTRIES = (("EMR", "Eastmarch", "EU"), ("NIS", "Norland Isles", "EU"))
_COUNTRY_KEY = ("code", "name", "countryContinent")


@F.pandas_udf(T.StringType())
def spelling(names: pd.Series) -> pd.Series:
    """A name without outer white space, in Unicode form NFC and case-folded; accents and inner spaces count."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip()).casefold(), na_action="ignore")


def similar_countries(nationalities: DataFrame, country_list: DataFrame) -> DataFrame:
    """The country list repeated for every nationality that equals no name but is spelt like one.

    Only different nationalities are compared, never the lines that have them.
    """
    unmatched = nationalities.select("nationality").distinct().join(
        country_list.select(F.col("name").alias("nationality")), "nationality", "left_anti"
    )
    spelt = country_list.withColumn("spelling", spelling("name"))
    return unmatched.withColumn("spelling", spelling("nationality")).join(spelt, "spelling").drop("spelling")


def recover_unmatched_players(spark: SparkSession, tables_dir: str, unmatched: str | None = None) -> DataFrame:
    """The dropped player lines whose nationality differs from a country's name only in case, outer white space or Unicode form.

    Lines that match no country even so are stored at ``unmatched``.
    """
    path = unmatched or RunFolder(spark, "recovery").path("unmatched")
    lines, country_list = read_table(spark, tables_dir, "player_feed"), countries(spark, tables_dir)
    similar = similar_countries(lines, country_list)
    known = country_list.select(F.col("name").alias("nationality")).union(similar.select("nationality")).distinct()
    write_parquet(join_dimension(lines, known, "nationality", how="left_anti"), path)
    return enrich_players(lines, similar, keep=("nationality",), match="nationality").select("nationality", *ENRICHED_COLUMNS)


def completed_countries(listed: DataFrame, added: DataFrame) -> DataFrame:
    """The country list with the countries of ``added`` that it lacks, each once."""
    same = [listed[c].eqNullSafe(added[c]) for c in _COUNTRY_KEY]
    new = added.dropDuplicates(list(_COUNTRY_KEY)).join(listed, same, "left_anti")
    return listed.unionByName(new)


def add_missing_countries(
    spark: SparkSession,
    tables_dir: str,
    added: Sequence[tuple[str, str, str]] = MISSING_COUNTRIES,
    target: str | None = None,
) -> DataFrame:
    """Add countries to the list and store the current players as if they had always been on it.

    Players of an added country were dropped by the load and by every merge since, so the
    player file, all change files and all delete files are applied again with the
    completed list. The countries are kept beside the table at ``target``: a later run
    there, also with none to add, brings in new files under the same list. Readers see the
    earlier version of the table until the new one is complete.
    """
    path = target or RunFolder(spark, "added-countries").root
    if added:
        rows = [(None, code, name, None, None, None, continent) for code, name, continent in added]
        write_parquet(spark.createDataFrame(rows, COUNTRY_ROWS).coalesce(1), f"{path}/countries/{uuid.uuid4().hex}")
    known, country_list = read_if_present(spark, f"{path}/countries/*", COUNTRY_ROWS), countries(spark, tables_dir)
    if known is not None:
        country_list = completed_countries(country_list, known)

    lines = enrich_players(read_table(spark, tables_dir, "player_feed"), country_list)
    changes = enrich_players(delta_lines(spark, tables_dir), country_list, keep=("file_name", "file_time", "line_no"))
    deletes = read_table(spark, tables_dir, "player_deletes")
    # Any event of a player comes after the player file, so only players without one are still as loaded.
    as_loaded = keyed_rows(lines).join(touched_identities(lines, changes, deletes), list(IDENTITY), "left_anti")
    changed = state_as_of_now(history(None, kept_rows(changes), deletes), IDENTITY, DELETE_KEY)
    players = as_loaded.select(*ENRICHED_COLUMNS).unionByName(changed.select(*ENRICHED_COLUMNS))
    return store_keyed(spark, players, f"{path}/players").select(*ENRICHED_COLUMNS)
