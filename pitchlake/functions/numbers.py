"""Strict integer parsing of text columns.

Spark's own cast accepts ``'87.5'`` as 87; these helpers only accept whole
numbers written as digits, so malformed text becomes null instead of a wrong
number.
"""

from pyspark.sql import Column, functions as F

# White space trimmed from both ends: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(col: Column | str) -> Column:
    """The text without white space at either end."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def parse_int(col: Column | str) -> Column:
    """Trimmed text of an optional sign and digits as an int; null otherwise or on overflow."""
    text = trim_space(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def digits_int(col: Column | str) -> Column:
    """Trimmed text of digits only (no sign) as an int; null otherwise or on overflow."""
    text = trim_space(col)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
