"""Row and column steps of the loads: renames, the NULL-key filter and column derivations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def renamed_columns(columns: Iterable[str], mapping: Mapping[str, str]) -> list[str]:
    """Names after an exact, case-sensitive lookup; unmapped names pass through and unused keys are ignored."""
    return [mapping.get(c, c) for c in columns]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact lookup, keeping their order.

    Positional (``toDF``), so a header differing only in case or in an invisible character stays unmapped
    instead of being matched loosely.
    """
    return df.toDF(*renamed_columns(df.columns, mapping))


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any key is NULL; an empty or blank key is kept.

    Written as ``IS NOT NULL`` predicates so the filter reaches the file scan.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def derive_columns(df: DataFrame, expressions: Mapping[str, Column], drop: Iterable[str] = ()) -> DataFrame:
    """Replace existing columns in place and append new ones in one projection, then drop helpers."""
    out = df.withColumns(dict(expressions))
    drop = list(drop)
    return out.drop(*drop) if drop else out
