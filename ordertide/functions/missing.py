"""Missing-value tokens of the lookup feeds.

The lookups arrive as CSV text, and common CSV readers treat a fixed set of
tokens as "no value".  The lookups follow that rule, so that, for example,
the country code ``NA`` reads as missing, as it does in a default pandas
read of the same file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a missing value, matched exactly (case sensitive, no
# trimming): the default NA tokens of the pandas CSV reader.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when ``c`` is NULL or one of ``tokens``, else ``c`` unchanged."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
