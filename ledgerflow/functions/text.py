"""Text cleaning used by the typed loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(col: Column, width: int) -> Column:
    """First ``width`` characters (code points), untrimmed, like a VARCHAR(n) assignment."""
    return F.substring(col, 1, width)


def blank_to_null(col: Column) -> Column:
    """Strip leading and trailing spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(col), F.lit(""))


def letters_only(col: Column) -> Column:
    """Keep only the capital letters A to Z; an empty result becomes NULL."""
    return F.nullif(F.regexp_replace(col, "[^A-Z]", ""), F.lit(""))


def prefix_as_int(number: Column, width: int = 5) -> Column:
    """The first ``width`` characters as an integer, NULL unless they are all digits."""
    head = F.substring(number, 1, width)
    return F.when(head.rlike(f"^[0-9]{{{width}}}$"), head.cast("int"))
