"""Parsing of instant text in the forms order feeds deliver.

Accepted forms (ISO 8601 calendar dates only):

* ``yyyy-MM-dd``, meaning midnight UTC;
* ``yyyy-MM-ddTHH:mm`` or with a space instead of ``T``, optionally with
  seconds and their fraction, and optionally a zone ``Z`` or ``+HH:MM``/``-HH:MM``.
  Text without a zone is UTC.

Anything else (day-first dates, words such as ``NaT``, impossible dates such
as month 13) parses to NULL.  The result does not depend on the session zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_instant(text: Column, formats: Sequence[str] = ()) -> Column:
    """Timestamp for text in an accepted form, else NULL.

    ``formats`` are further accepted patterns such as ``dd/MM/yyyy HH:mm``.  The
    whole text has to match; without a zone they are read in the session's zone,
    which the loads pin to UTC.
    """
    no_seconds = (F.length(text) > 10) & (F.substring(text, 17, 1) != ":")
    whole = F.when(no_seconds, F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6))).otherwise(text)
    with_zone = (
        F.when(text.rlike(_HAS_ZONE), whole)
        .when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .otherwise(F.concat(whole, F.lit("Z")))
    )
    known = F.when(text.rlike(INSTANT_PATTERN), with_zone.try_cast("timestamp"))
    return F.coalesce(known, *(F.try_to_timestamp(text, F.lit(f)) for f in formats))
