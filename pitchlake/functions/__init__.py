"""Column expressions used by the jobs; all are built-in Spark SQL functions."""

from pitchlake.functions.money import money_amount, money_text_legacy, plain_number, with_money_amounts
from pitchlake.functions.numbers import digits_int, parse_int, trim_space

__all__ = [
    "digits_int",
    "money_amount",
    "money_text_legacy",
    "parse_int",
    "plain_number",
    "trim_space",
    "with_money_amounts",
]
