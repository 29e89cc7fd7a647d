"""Money parsing against a plain-Python reading of the same rule, on generated text."""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchlake.functions.money import money_amount, with_money_amounts

_WHITE = " \t\n\r\f\v"


def expected(text: str | None) -> decimal.Decimal | None:
    if text is None:
        return None
    t = text.strip(_WHITE).upper()
    m = re.fullmatch(r"€?([0-9]+)(?:\.([0-9]+))?([KM]?)", t)
    if not m:
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 200
        n = decimal.Decimal(m.group(1) + "." + (m.group(2) or "0"))
        n *= {"K": 1000, "M": 1000000, "": 1}[m.group(3)]
        q = n.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None if q >= decimal.Decimal(10) ** 16 else q


digits = st.text(alphabet="0123456789", min_size=1, max_size=22)
money_text = st.builds(
    lambda pad1, euro, whole, frac, suffix, pad2: f"{pad1}{euro}{whole}{frac}{suffix}{pad2}",
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["", "€", "€", "-€", "EUR "]),
    digits,
    st.one_of(st.just(""), st.builds(lambda d: "." + d, st.text(alphabet="0123456789", min_size=0, max_size=12))),
    st.sampled_from(["", "K", "M", "k", "m", "B", ",5M"]),
    st.sampled_from(["", " ", "\n"]),
)
values = st.one_of(money_text, st.text(max_size=8), st.none())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=150, max_size=250))
def test_money_matches_plain_python(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, money string")
    got = with_money_amounts(df, {"staged": "money"}).select("i", "money", "staged", money_amount("money").alias("inline"))
    for r in got.collect():
        want = expected(r.money)
        assert r.staged == want, repr(r.money)
        assert r.inline == want, repr(r.money)
