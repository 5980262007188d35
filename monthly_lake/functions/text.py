"""Text column expressions: digit cleaning, name normalization and accent folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the published files use it: ASCII blanks, line breaks and the no-break space U+00A0.
WHITESPACE_RUN = "[\\s\\u00A0\\u0085\\u2028\\u2029]+"

# Accented Latin-1 letters and the base letter each folds to, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿ"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: str | Column) -> Column:
    """Keep only the ASCII digits 0-9, leading zeros included; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def has_digit(c: str | Column) -> Column:
    return _col(c).rlike("[0-9]")


def normalize_name(c: str | Column) -> Column:
    """Upper case, every run of white space as one space, no leading or trailing space; accents kept."""
    return F.trim(F.regexp_replace(F.upper(_col(c)), WHITESPACE_RUN, " "))


def fold_text(c: str | Column) -> Column:
    """Accents removed, lower case and every run of white space (line breaks included) as one space."""
    return F.regexp_replace(F.lower(F.translate(_col(c), ACCENTED, UNACCENTED)), WHITESPACE_RUN, " ")
