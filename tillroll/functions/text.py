"""Text expressions: word capitalisation and derived contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of

# Splits text into words and single white-space characters, keeping both.
_WORDS_AND_SPACES = r"(?U)(?<=\s)|(?=\s)"
_REST_OF_WORD = 2147483647


def _capital(letter: Column) -> Column:
    return F.when(F.char_length(F.upper(letter)) > 1, letter).otherwise(F.upper(letter))


def capitalize_words(c: str | Column) -> Column:
    """Each word's first character in upper case and the rest in lower case.

    Words are split at any white space, which is kept as it is, so ``el PASO``
    becomes ``El Paso`` and ``winston-salem`` becomes ``Winston-salem``.
    Unlike ``initcap`` this also splits at tabs and other white space, and
    uses upper case rather than title case for the first letter.  Applying it
    twice changes nothing more: a first character without an upper case of one
    character, such as ß, stays.
    """
    tokens = F.split(col_of(c), _WORDS_AND_SPACES)
    capitalized = F.transform(
        tokens,
        lambda t: F.concat(_capital(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, _REST_OF_WORD))),
    )
    return F.array_join(capitalized, "")


def derive_username(name: str | Column) -> Column:
    """The name in lower case with each space replaced by a dot."""
    return F.replace(F.lower(col_of(name)), F.lit(" "), F.lit("."))


def derive_email(name: str | Column, domain: str = "example.com") -> Column:
    """The derived username at a domain; a null name gives null."""
    return F.concat(derive_username(name), F.lit("@" + domain))


def compose_timestamp(date_text: str | Column, hour: Column) -> Column:
    """Date text, a space, the hour as two digits and ``:00:00``."""
    return F.concat(
        col_of(date_text),
        F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":00:00"),
    )
