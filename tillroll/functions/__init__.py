"""Column expressions built only from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the
JVM under whole-stage code generation and works with ANSI mode on: parsers use
the ``try_`` forms and a shape check, never a cast that can raise.
"""

from tillroll.functions.columns import col_of, nan_to_null
from tillroll.functions.dates import (
    parse_iso_date,
    parse_local_timestamp,
    parse_mixed_dates,
    parse_month_day_year,
)
from tillroll.functions.draws import draw_index, draw_integer, draw_label, draw_split, seeded_uniform
from tillroll.functions.hashing import hash_bucket
from tillroll.functions.money import parse_currency
from tillroll.functions.text import (
    capitalize_words,
    compose_timestamp,
    derive_email,
    derive_username,
)

__all__ = [
    "capitalize_words",
    "col_of",
    "compose_timestamp",
    "derive_email",
    "derive_username",
    "draw_index",
    "draw_integer",
    "draw_label",
    "draw_split",
    "hash_bucket",
    "nan_to_null",
    "parse_currency",
    "parse_iso_date",
    "parse_local_timestamp",
    "parse_mixed_dates",
    "parse_month_day_year",
    "seeded_uniform",
]
