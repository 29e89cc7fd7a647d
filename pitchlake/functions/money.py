"""Money text such as ``'€1.3M'`` as exact amounts.

The exact reading shifts the decimal point by the suffix before rounding, so
``'€1.3M'`` is 1,300,000.00 rather than the 1.3 that plain text replacement
gives. The legacy textual cleaning is kept beside it for comparing with old
outputs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from pitchlake.functions.numbers import trim_space

# Trimmed, upper-cased money text: optional euro sign, digits, optional
# fraction, optional thousand (K) or million (M) suffix.
MONEY_PATTERN = r"^€?[0-9]+(\.[0-9]+)?[KM]?$"


def _text(col: Column | str) -> Column:
    return F.upper(trim_space(col))


def _amount(text: Column) -> Column:
    """The amount of trimmed, upper-cased money text, rounded to cents; null if not money.

    One regular expression checks the shape; everything else is plain string
    work on few references to the text, so the expression stays cheap even
    where the optimizer copies it (into a pushed-down filter, say). Once the
    shape is known, dropping the euro sign and suffix leaves the number, and
    the suffix's place in ``KM`` gives the shift (K: 3 digits, M: 6). The
    decimal point is moved in the text itself; only three fraction digits
    beyond it can change a half-away-from-zero rounding to cents, so the rest
    is cut before the one exact decimal conversion. Amounts needing more than
    16 integer digits do not fit ``decimal(18,2)`` and become null.
    """
    number = F.translate(text, "€KM", "")
    shift = F.instr(F.lit("KM"), F.right(text, F.lit(1))) * 3
    whole = F.split_part(number, F.lit("."), F.lit(1))
    fraction = F.concat(F.split_part(number, F.lit("."), F.lit(2)), F.lit("000000000"))
    shifted = F.concat(whole, F.substr(fraction, F.lit(1), shift), F.lit("."), F.substr(fraction, shift + 1, F.lit(3)))
    exact = shifted.try_cast("decimal(38,3)").try_cast("decimal(18,2)")
    return F.when(text.rlike(MONEY_PATTERN), exact)


def money_amount(col: Column | str) -> Column:
    """Exact ``decimal(18,2)`` amount of money text; null when unreadable or too large."""
    return _amount(_text(col))


def with_money_amounts(df: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Add one exact amount column per ``{output: money text column}`` (as :func:`money_amount`).

    The trimmed text is projected first, so trimming runs once per value.
    """
    step = df.withColumns({f"_mt_{out}": _text(src) for out, src in targets.items()})
    step = step.withColumns({out: _amount(F.col(f"_mt_{out}")) for out in targets})
    return step.drop(*[f"_mt_{out}" for out in targets])


def money_text_legacy(col: Column | str) -> Column:
    """The legacy cleaning: drop every euro sign, then K to 000, then M to 000000, as text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.replace(F.replace(c, F.lit("€"), F.lit("")), F.lit("K"), F.lit("000")), F.lit("M"), F.lit("000000"))


def plain_number(col: Column | str) -> Column:
    """Trimmed text of an optional sign, digits and optional fraction as a double; else null."""
    text = trim_space(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))
