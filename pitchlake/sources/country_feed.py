"""The fetched country list: pages of JSON arrays of flat country objects."""

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from pitchlake.schemas import COUNTRY_ELEMENT


def country_rows(feed: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of the JSON array in each page body.

    Fields are kept as text exactly as sent (zero padding, accents, ``NA``);
    ``\\u`` escapes and raw UTF-8 decode to the same text. A missing field or a
    JSON null gives null. A body that is not a JSON array of objects (an object,
    an array holding other values, broken JSON) contributes no rows. Repeated
    elements stay repeated, and ``page_no`` tells where each came from.
    """
    is_array = F.col(body).rlike(r"^\s*\[[\s\S]*\]\s*$")
    elements = F.from_json(F.col(body), T.ArrayType(T.StringType()))
    all_objects = F.forall(elements, lambda e: F.coalesce(e.startswith("{"), F.lit(False)))
    parsed = F.when(is_array & all_objects, F.from_json(F.col(body), T.ArrayType(COUNTRY_ELEMENT)))
    return feed.select("page_no", F.inline(parsed))
