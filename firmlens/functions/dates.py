"""Partial dates of profile histories as month indexes.

A month index is ``year * 12 + month``. Profile dates read ``Aug 2020`` (English three-letter month, any case),
a bare year ``2020`` or ``Present``; everything else is treated as unknown (NULL).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

MON_YEAR = r"^([A-Za-z]{3}) ([0-9]{4})$"
BARE_YEAR = r"^[0-9]{4}$"


def as_of_month(as_of: str | _dt.date) -> int:
    """Month index of an ISO date."""
    day = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return day.year * 12 + day.month


def month_number(text: Column) -> Column:
    """1..12 for a ``Mon YYYY`` text, 0 when the month word is unknown."""
    words = F.array(*[F.lit(m) for m in MONTHS])
    return F.array_position(words, F.lower(F.regexp_extract(text, MON_YEAR, 1))).cast("int")


def month_index(text: Column, as_of: str, bare_year_month: int = 1) -> Column:
    """Month index of a profile date text; a bare year counts as ``bare_year_month``."""
    year = F.regexp_extract(text, MON_YEAR, 2)
    month = month_number(text)
    return (
        F.when(text == F.lit("Present"), F.lit(as_of_month(as_of)))
        .when(text.rlike(BARE_YEAR), text.cast("int") * 12 + bare_year_month)
        .when(text.rlike(MON_YEAR) & (month > 0), year.cast("int") * 12 + month)
        .cast("int")
    )


def is_bare_year(text: Column) -> Column:
    return text.rlike(BARE_YEAR)
