"""Price text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of
from tillroll.functions.dates import strip_white_space

# Characters removed from price text before parsing: double quote, rupee sign, comma.
PRICE_NOISE = '"₹,'

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_currency(c: str | Column, noise: str = PRICE_NOISE) -> Column:
    """Price text such as ``"₹1,23,456.50"`` to a double; anything else to null.

    Quotes, currency signs and group separators are deleted and white space
    trimmed; what remains must be a plain decimal number (``1.2e3`` is 1200).
    ``try_cast`` alone would also accept ``2f``, ``nan`` or ``inf``, so the
    shape is checked first.
    """
    cleaned = strip_white_space(F.translate(col_of(c), noise, ""))
    return F.when(cleaned.rlike(PLAIN_NUMBER_SHAPE), cleaned.try_cast("double"))
