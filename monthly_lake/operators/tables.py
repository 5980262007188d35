"""Curated catalog tables: partitioned, clustered writes and merges that readers see all at once, and reads.

A table ``db.name`` is a view over its newest version, a table of its own with the data in a fresh folder. A
write or merge first builds the new version completely and then publishes it with one catalog call, so readers
see the whole old table or the whole new one, and a job that stops half-way changes nothing for them. A merge
writes only the partitions that change; the new version takes the others from their old folders. Folders of
earlier versions stay, since later versions and running readers may still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "orc")
# Folder and catalog name of a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partitions named in one catalog statement.
PARTITIONS_PER_CALL = 200


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at a given location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def _split(table: str) -> tuple[str, str]:
    db, _, name = table.rpartition(".")
    return db or "default", name


def database_location(spark: SparkSession, database: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
    info = {r[0]: r[1] for r in rows}
    return info.get("Location", "").rstrip("/")


def cluster_within_partitions(df: DataFrame, partition_by: Sequence[str], key: str) -> DataFrame:
    """Order rows for a clustered write: range-partition on (partitions..., key) and sort each task's rows.

    Each output file then holds one contiguous key range of one table partition, so files are sorted by
    ``key`` and their ranges do not overlap (equal keys always go to the same task). Without a fixed task
    count, adaptive execution sizes the ranges to the advisory partition size, which keeps files large.
    """
    cols = [*partition_by, key]
    return df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in cols]).sortWithinPartitions(*cols)


def write_partitioned_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = ("ano", "mes"),
    format: str = "parquet",
    cluster_by: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Replace the whole table ``db.name`` with ``df``, partitioned by ``partition_by``.

    Creates the database if absent (at ``location`` when given). With ``cluster_by``, rows are range
    partitioned and sorted by that key inside each table partition before the write, so data is written once.
    Returns the saved table.
    """
    if format not in FORMATS:
        raise ValueError(f"tables are written as {' or '.join(FORMATS)}, not {format}")
    spark = df.sparkSession
    db, name = _split(table)
    create_database(spark, db, location)
    folder = _write_version(df, db, name, partition_by, format, cluster_by)
    return _publish(spark, db, name, df.schema, partition_by, format, folder)


def _write_version(df, db, name, partition_by, format, cluster_by) -> str:
    folder = f"{database_location(df.sparkSession, db)}/{name}/_v{uuid.uuid4().hex}"
    out = cluster_within_partitions(df, partition_by, cluster_by) if cluster_by else df
    writer = out.write.format(format).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def _properties(spark: SparkSession, db: str, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(f"`{db}`.`{name}`"):
        return {}
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES `{db}`.`{name}`").collect()}


def table_version(spark: SparkSession, table: str) -> str | None:
    """The name of the version that ``table`` shows now, which every write or merge changes; None if there is no table."""
    return _properties(spark, *_split(table)).get("lake.version")


def _publish(spark, db, name, schema, partition_by, format, folder, unchanged=()) -> DataFrame:
    """Build the version at ``folder``, with ``unchanged`` (partition values, folder) pairs of the version before
    it, and then show it under the table's name: the one step that readers notice."""
    before = _properties(spark, db, name)
    version = f"{name}__v{uuid.uuid4().hex}"
    cols = [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE `{db}`.`{version}` ({ddl}) USING {format}{parts} LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"ALTER TABLE `{db}`.`{version}` RECOVER PARTITIONS")
    for i in range(0, len(unchanged), PARTITIONS_PER_CALL):
        added = " ".join(f"PARTITION ({_partition_spec(partition_by, values)}) LOCATION '{path}'" for values, path in unchanged[i : i + PARTITIONS_PER_CALL])
        spark.sql(f"ALTER TABLE `{db}`.`{version}` ADD {added}")
    notes = {"lake.version": version, "lake.format": format, "lake.before": before.get("lake.version", "")}
    properties = ", ".join(f"'{k}' = '{v}'" for k, v in notes.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW `{db}`.`{name}` TBLPROPERTIES ({properties}) AS SELECT * FROM `{db}`.`{version}`"
    )
    # Readers may still be planning on the version just replaced, so only the one before it leaves the catalog.
    if before.get("lake.before"):
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{before['lake.before']}`")
    return spark.table(f"`{db}`.`{name}`")


def write_table(df: DataFrame, table: str, location: str | None = None, format: str = "parquet") -> DataFrame:
    """Replace an unpartitioned table."""
    return write_partitioned_table(df, table, partition_by=(), format=format, location=location)


def preview_table(
    spark: SparkSession, table: str, n: int = 100, order_by: Sequence[str] = ()
) -> DataFrame:
    """The first ``n`` rows of a table; with ``order_by`` a repeatable top-n (ascending, NULL first)."""
    df = spark.table(table)
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def partition_read(spark: SparkSession, table: str, **values: str) -> DataFrame:
    """Rows of one table partition; the equality filters on partition columns prune every other folder."""
    df = spark.table(table)
    for k, v in values.items():
        df = df.where(F.col(k) == F.lit(v))
    return df


def key_range_read(spark: SparkSession, table: str, key: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= key <= hi``; the bounds reach the Parquet reader, which skips files and row groups
    whose key statistics lie outside the range (effective because files are clustered by ``key``)."""
    return spark.table(table).where((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi)))


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with ``surplus``: by how many (below 0 if fewer).

    Columns are matched by name and NULLs are equal. Both tables are grouped together, in one shuffle.
    """
    counted = one.withColumn("surplus", F.lit(1)).unionByName(other.withColumn("surplus", F.lit(-1)))
    return counted.groupBy(*[F.col(f"`{c}`") for c in one.columns]).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def touched_partitions(
    spark: SparkSession, table: str, new_rows: DataFrame, files: DataFrame, partition_by: Sequence[str] = ("ano", "mes")
) -> list[tuple]:
    """The partitions that hold rows of ``files`` or that ``new_rows`` go to: one entry for each, at most."""
    file_col = files.columns[0]
    old = spark.table(table).join(files, file_col, "left_semi").select(*partition_by)
    new = _as_saved(new_rows, partition_by).select(*partition_by)
    return [tuple(r) for r in old.unionByName(new).distinct().collect()]


def _as_saved(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """An empty text is saved as NULL in a partition column."""
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in partition_by})


def in_partitions(df: DataFrame, partitions: Sequence[tuple], partition_by: Sequence[str]) -> DataFrame:
    """Rows of the listed partitions. The value lists for each column prune folders before the exact match."""
    for i, c in enumerate(partition_by):
        values = {p[i] for p in partitions}
        df = df.where(F.col(c).isin(sorted(values - {None})) | (F.col(c).isNull() & F.lit(None in values)))
    if len(partition_by) == 1:
        return df
    listed = df.sparkSession.createDataFrame(list(partitions), df.select(*partition_by).schema)
    return df.join(listed, [df[c].eqNullSafe(listed[c]) for c in partition_by], "left_semi")


def replace_rows_by_file(
    spark: SparkSession,
    table: str,
    new_rows: DataFrame,
    files: DataFrame,
    partition_by: Sequence[str] = ("ano", "mes"),
    cluster_by: str | None = "cpf",
    touched: list[tuple] | None = None,
) -> DataFrame:
    """Replace every row of ``table`` that came from one of ``files`` (one column of names) by ``new_rows``.

    Only the partitions of ``touched_partitions`` are written; other rows stay. ``new_rows`` is read twice and
    must give the same rows each time. Applying the same batch again changes nothing.
    """
    if touched is None:
        touched = touched_partitions(spark, table, new_rows, files, partition_by)
    if not touched:
        return spark.table(table)
    current = spark.table(table)
    kept = in_partitions(current, touched, partition_by).join(files, files.columns[0], "left_anti")
    content = kept.select(*current.columns).unionByName(_as_saved(new_rows, partition_by).select(*current.columns))
    return overwrite_partitions(spark, table, content, touched, partition_by, cluster_by)


def overwrite_partitions(
    spark: SparkSession,
    table: str,
    content: DataFrame,
    partitions: Sequence[tuple],
    partition_by: Sequence[str] = ("ano", "mes"),
    cluster_by: str | None = None,
) -> DataFrame:
    """Make ``content`` the whole content of the listed ``partitions`` of ``table``; others stay as they are.

    A listed partition without rows in ``content`` disappears. All partitions change in one step.
    """
    db, name = _split(table)
    notes = _properties(spark, db, name)
    schema = spark.table(f"`{db}`.`{name}`").schema
    replaced = {tuple(NULL_PARTITION if v is None else str(v) for v in p) for p in partitions}
    folder = _write_version(content, db, name, partition_by, notes["lake.format"], cluster_by)
    unchanged = _partition_folders(spark, db, notes["lake.version"], replaced)
    return _publish(spark, db, name, schema, partition_by, notes["lake.format"], folder, unchanged)


def partition_folders(spark: SparkSession, table: str) -> dict[tuple, str]:
    """The folder of each partition of ``table``, by the partition's values. Each write gives a partition a new folder."""
    db, name = _split(table)
    folders = _partition_folders(spark, db, _properties(spark, db, name)["lake.version"])
    return {tuple(None if v == NULL_PARTITION else v for v in values): folder for values, folder in folders}


def _partition_spec(columns: Sequence[str], values: Sequence[str]) -> str:
    return ", ".join("`{}` = '{}'".format(c, v.replace("'", "\\'")) for c, v in zip(columns, values))


def _partition_folders(spark: SparkSession, db: str, version: str, leave_out: set[tuple] = frozenset()) -> list[tuple[tuple, str]]:
    """(partition values, folder) of each partition of a version but those to leave out, from the catalog alone."""
    found = []
    for (path,) in spark.sql(f"SHOW PARTITIONS `{db}`.`{version}`").collect():
        columns, values = zip(*[[unquote(x) for x in part.split("=", 1)] for part in path.split("/")])
        values = tuple(NULL_PARTITION if v == "null" else v for v in values)
        if values in leave_out:
            continue
        details = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{version}` PARTITION ({_partition_spec(columns, values)})").collect()
        found.append((values, next(r[1] for r in details if r[0] == "Location")))
    return found
