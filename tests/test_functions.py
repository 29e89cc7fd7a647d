"""Money, integer and country-feed parsing on hand-written values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.money import money_amount, money_text_legacy, plain_number, with_money_amounts
from pitchlake.functions.numbers import digits_int, parse_int
from pitchlake.sources.country_feed import country_rows

MONEY_CASES = [
    ("€45K", Decimal("45000.00"), "45000"),
    ("€3M", Decimal("3000000.00"), "3000000"),
    ("€2.7M", Decimal("2700000.00"), "2.7000000"),
    ("€1.25K", Decimal("1250.00"), "1.25000"),
    ("€0.00", Decimal("0.00"), "0.00"),
    ("€0", Decimal("0.00"), "0"),
    ("€7k", Decimal("7000.00"), "7k"),
    (" €1.5M ", Decimal("1500000.00"), " 1.5000000 "),
    ("-€4K", None, "-4000"),
    ("n/a", None, "n/a"),
    ("€1,5M", None, "1,5000000"),
    ("EUR 300K", None, "EUR 300000"),
    ("", None, ""),
    ("€", None, ""),
    ("€1.", None, "1."),
    ("€99999999999999M", None, "99999999999999000000"),
    ("€9999999999999999.994", Decimal("9999999999999999.99"), "9999999999999999.994"),
    ("€9999999999999999.995", None, "9999999999999999.995"),
    ("€1.0049K", Decimal("1004.90"), "1.0049000"),
    ("€1.000005K", Decimal("1000.01"), "1.000005000"),
    ("€1.000004999M", Decimal("1000005.00"), "1.000004999000000"),
    ("€0000000000000000000000000000001K", Decimal("1000.00"), "0000000000000000000000000000001000"),
    ("\t€12\n", Decimal("12.00"), "\t12\n"),
    (None, None, None),
]


def test_money_exact_and_textual(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(MONEY_CASES)], "i int, money string")
    rows = (
        with_money_amounts(df, {"staged": "money"})
        .select("i", "staged", money_amount("money").alias("inline"), money_text_legacy("money").alias("textual"))
        .orderBy("i")
        .collect()
    )
    for row, (text, exact, textual) in zip(rows, MONEY_CASES):
        assert row["staged"] == exact, text
        assert row["inline"] == exact, text
        assert row["textual"] == textual, text


@pytest.mark.parametrize(
    "text, value",
    [
        ("27", 27),
        (" 27 ", 27),
        ("+5", 5),
        ("-3", -3),
        ("2O", None),
        ("n/a", None),
        ("", None),
        ("87.5", None),
        ("2147483647", 2147483647),
        ("2147483648", None),
        (None, None),
    ],
)
def test_parse_int(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse_int("t").alias("v")).first()
    assert row["v"] == value


def test_digits_int_rejects_signs(spark):
    rows = spark.createDataFrame([("2008",), (" 2008",), ("+2008",), ("20O8",)], "t string").select(digits_int("t")).collect()
    assert [r[0] for r in rows] == [2008, 2008, None, None]


def test_plain_number(spark):
    rows = (
        spark.createDataFrame([("1.3",), ("-4000",), ("1,5000000",), ("7k",), (" 45000 ",)], "t string")
        .select(plain_number("t"))
        .collect()
    )
    assert [r[0] for r in rows] == [1.3, -4000.0, None, None, 45000.0]


def test_country_feed_pages(spark):
    # Made-up country pages: pretty-printed, \u escapes, an object instead of
    # an array, an array holding a non-object, broken JSON and a null body.
    pages = [
        (1, '[\n {"code": "NA", "name": "\\u00dclha", "number": "004", "countryContinent": "NA"}\n]'),
        (2, '[{"code": "XK", "name": "Ülha", "fullName": null, "countryContinent": "EU"}, {"code": "XK", "name": "Ülha"}]'),
        (3, '{"code": "ZZ", "name": "Solo"}'),
        (4, '[{"code": "ZY", "name": "Mixed"}, "x"]'),
        (5, "[{broken"),
        (6, None),
    ]
    feed = spark.createDataFrame(pages, "page_no int, body string")
    rows = country_rows(feed).orderBy("page_no", "code").collect()
    assert [(r.page_no, r.code, r.name, r.number, r.countryContinent) for r in rows] == [
        (1, "NA", "Ülha", "004", "NA"),
        (2, "XK", "Ülha", None, "EU"),
        (2, "XK", "Ülha", None, None),
    ]
    assert rows[1].fullName is None
