"""Tables that operators write once to shared storage and read again.

They cut the lineage: a lost executor costs its own tasks, never a recomputation of earlier steps.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.sources.landing import filesystem


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; where it is unset, one inside the warehouse, which driver
    and executors share as well. Checkpoints go there too."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


class _Active(threading.local):
    """What notes the staged tables of each thread."""

    def __init__(self):
        self.tables: list[StagedTables] = []


class StagedTables(threading.local):
    """The tables staged while this is active (``with``), to be removed once what was built on them is saved.

    Each thread has its own, so jobs side by side never remove one another's.
    """

    _active = _Active()

    def __init__(self):
        self._paths: list[str] = []

    def __enter__(self) -> StagedTables:
        self._active.tables.append(self)
        return self

    def __exit__(self, *_) -> None:
        self._active.tables.remove(self)

    @classmethod
    def note(cls, path: str) -> None:
        for tables in cls._active.tables:
            tables._paths.append(path)

    def remove(self) -> None:
        while self._paths:
            system, base = filesystem(self._paths.pop())
            system.delete_dir(base)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    StagedTables.note(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, carry: list[str], name: str, **computed: Column) -> DataFrame:
    """``row, doc`` and the computed columns, staged: ``row`` tells apart even equal rows and stays the same when
    the table is read again; ``doc`` holds the columns to carry, whatever their names."""
    columns = [value.alias(key) for key, value in computed.items()]
    doc = F.struct(*[docs[f"`{c}`"] for c in carry]).alias("doc")
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), doc, *columns), name)


def first_row(doc_id: Column, row: Column) -> Column:
    """What orders rows by ``doc_id``, NULL last, and equal ids by their place in the table."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), row.alias("row"))
