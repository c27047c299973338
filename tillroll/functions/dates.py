"""Strict date and timestamp parsing for text columns.

Spark's pattern parser is lenient about field widths (``M/d/yyyy`` also reads
``003/07/2019``), so each parser first checks the text's shape with a regular
expression and then lets ``try_to_date`` or ``try_to_timestamp`` reject
impossible calendar values such as 2/30 or hour 24.  Nothing raises under ANSI
mode: bad text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of

# Text shapes accepted by the parsers below.
MONTH_DAY_YEAR_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
LOCAL_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def parse_month_day_year(c: str | Column) -> Column:
    """``M/d/yyyy`` text (one- or two-digit month and day, month first) to a date."""
    text = col_of(c)
    return F.when(text.rlike(MONTH_DAY_YEAR_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other shape or an impossible date gives null."""
    text = col_of(c)
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_mixed_dates(c: str | Column, trim: bool = True) -> Column:
    """Try ``M/d/yyyy`` and then ``yyyy-MM-dd``; surrounding white space is ignored."""
    text = strip_white_space(c) if trim else col_of(c)
    return F.coalesce(parse_month_day_year(text), parse_iso_date(text))


def parse_local_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp read in the session time zone.

    The wall-clock value is kept as written; text that is not a real date-time
    (hour 24, month 13, free text, empty) gives null.
    """
    text = col_of(c)
    return F.when(
        text.rlike(LOCAL_TIMESTAMP_SHAPE),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
    )
