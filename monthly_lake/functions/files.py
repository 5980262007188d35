"""Lineage expressions: the file a row came from and the period its name carries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_file_name() -> Column:
    """Last path segment of the file each scanned row came from, URI-escaped as the file system reports it.

    Reads the file-source metadata column, which unlike ``input_file_name()`` is deterministic, so filters
    can still move below it.
    """
    return F.col("_metadata.file_name")


def source_file_path() -> Column:
    return F.col("_metadata.file_path")


def file_name_prefix(c: str | Column) -> Column:
    """Text before the first '_' (all of it when there is none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "_", 1)


def period_from_file_name(c: str | Column) -> tuple[Column, Column]:
    """Year (characters 1-4) and month (5-6) of a file name's leading token, without validation."""
    prefix = file_name_prefix(c)
    return F.substring(prefix, 1, 4), F.substring(prefix, 5, 2)


def period_dir(period: str | Column) -> Column:
    """``yyyy/MM`` folder of a ``yyyyMM`` period."""
    p = F.col(period) if isinstance(period, str) else period
    return F.concat(F.substring(p, 1, 4), F.lit("/"), F.substring(p, 5, 2))
