"""Byte/text transcoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_latin1(c: str | Column) -> Column:
    """Decode bytes as ISO-8859-1: each byte b becomes the character with code point b (0x96 is U+0096)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.decode(col, "ISO-8859-1")


def encode_latin1(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.encode(col, "ISO-8859-1")
