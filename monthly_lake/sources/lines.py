"""The line store: published releases, archive entries and the rows of every published dataset file.

A line store is a directory holding one Parquet table per name (``releases``, ``archive_members``,
``register_lines``, ``remark_lines``, ``payroll_lines``). Line tables carry their lineage first
(``release_id``, ``file_name``, ``file_time``) and the file's columns as text.

A period's *current* content is its highest revision that is a real archive (HTTP 200 serving a ZIP).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthly_lake.session import broadcast_if_small

LINEAGE = ("release_id", "file_name", "file_time")

# Publications are one row per monthly release attempt, so a bound of this size holds for centuries.
MAX_RELEASES = 100_000
# A release has a few files.
MAX_FILES = 100_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def is_real_archive() -> F.Column:
    return (F.col("http_status") == 200) & (F.col("content_type") == "application/zip")


def real_releases(releases: DataFrame) -> DataFrame:
    return releases.where(is_real_archive())


def current_releases(releases: DataFrame) -> DataFrame:
    """(release_id, period) of each period's highest real-archive revision; size-checked for broadcast."""
    w = Window.partitionBy("period").orderBy(F.col("revision").desc(), F.col("published_at").desc())
    cur = (
        real_releases(releases)
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("release_id", "period")
    )
    return broadcast_if_small(cur, MAX_RELEASES)


def release_periods(releases: DataFrame) -> DataFrame:
    """(release_id, period) of every release; size-checked for broadcast."""
    return broadcast_if_small(releases.select("release_id", "period"), MAX_RELEASES)


def line_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a line's fields, which tells repeated lines without keeping them; NULL differs from empty text."""
    return F.sha2(F.concat_ws("\x1f", *[F.coalesce(F.col(c), F.lit("\x00")) for c in columns]), 256)


def current_lines(
    lines: DataFrame, releases: DataFrame, distinct: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows of each period's current release with ``period`` added; exact repeats once when ``distinct``.

    Distinctness compares the file's data columns and the period, ignoring lineage, so a line repeated in
    one file counts once. With ``columns``, only those are returned, and only they and a digest of the line are shuffled.
    """
    data_cols = [c for c in lines.columns if c not in LINEAGE]
    joined = lines.join(current_releases(releases), "release_id")
    if distinct:
        # Duplicates are found by hashing whole rows, which spreads any hot person or NULL id evenly; a
        # shuffle keyed by person would put all of one hot key's rows into one task.
        if columns is None:
            return joined.select("period", *data_cols).dropDuplicates()
        return joined.select("period", *columns, line_digest(data_cols).alias("_line")).dropDuplicates().drop("_line")
    return joined.select("period", *(columns or lines.columns))


def current_file_lines(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Lines landed for each (period, file_name): those from the period's highest real revision holding F.

    A later revision that lacks a file does not hide the earlier revision's copy of it.
    """
    rel = broadcast_if_small(real_releases(releases).select("release_id", "period", "revision"), MAX_RELEASES)
    files = lines.select("release_id", "file_name").distinct().join(rel, "release_id")
    w = Window.partitionBy("period", "file_name").orderBy(F.col("revision").desc())
    chosen = files.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select("release_id", "file_name", "period")
    # Without the broadcast, all lines are shuffled and sorted by the few files that they belong to.
    return lines.join(broadcast_if_small(chosen, MAX_FILES), ["release_id", "file_name"])


class LineStore:
    """Reads the tables of one line-store directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def releases(self) -> DataFrame:
        return self.table("releases")

    @property
    def archive_members(self) -> DataFrame:
        return self.table("archive_members")

    @property
    def register(self) -> DataFrame:
        return self.table("register_lines")

    @property
    def remarks(self) -> DataFrame:
        return self.table("remark_lines")

    @property
    def payroll(self) -> DataFrame:
        return self.table("payroll_lines")

    def current(self, name: str, distinct: bool = True) -> DataFrame:
        return current_lines(self.table(name), self.releases, distinct=distinct)
