"""Column-level building blocks: missing-value tokens, instant parsing, money."""

from ordertide.functions.missing import MISSING_TOKENS, null_if_missing
from ordertide.functions.money import MONEY, plain_decimal_to_cents, to_cents
from ordertide.functions.timeparse import INSTANT_PATTERN, parse_instant

__all__ = [
    "INSTANT_PATTERN",
    "MISSING_TOKENS",
    "MONEY",
    "null_if_missing",
    "parse_instant",
    "plain_decimal_to_cents",
    "to_cents",
]
