"""Date expressions over sale dates that arrive as ISO text.

A sale date is valid only when its text is exactly ``YYYY-MM-DD`` for a real
calendar day with a year from 0001 to 9999. Anything else (``2024-02-30``,
``2023/07/15``, ``N/D``, empty text, ``0000-00-00``, padded text) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tejido.functions.columns import as_col

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column | str) -> Column:
    """The DATE written by ``text``, or null when it is not a strict ISO date."""
    t = as_col(text)
    well_formed = t.rlike(ISO_DATE_PATTERN) & ~t.startswith("0000")
    return F.when(well_formed, F.try_to_date(t, "yyyy-MM-dd"))


def month_bucket(text: Column | str) -> Column:
    """``YYYY-MM`` of a valid ISO date text, else null."""
    t = as_col(text)
    return F.when(iso_date(t).isNotNull(), t.substr(1, 7))


def year_text(text: Column | str) -> Column:
    """Four-digit year of a valid ISO date text, as text, else null."""
    t = as_col(text)
    return F.when(iso_date(t).isNotNull(), t.substr(1, 4))
