"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import numbered, staged

#: White space that does not count when texts are compared.
BLANKS = (" ", "\t", "\n", "\x0b", "\f", "\r")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space, as lowercase hex; NULL counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    return F.sha2(bare, 256)


def _indexed(docs: DataFrame, index: str, carry: list[str], buckets: int) -> tuple[DataFrame, DataFrame]:
    """(numbered rows with their digests, one row per digest with the document that stays), after adding the new
    digests to the index."""
    spark = docs.sparkSession
    length = F.length(F.coalesce(docs["text"], F.lit("")))
    rows = numbered(docs, carry, "digests", doc_id=docs["doc_id"], text_sha256=text_digest(docs["text"]), n=length)
    order = F.struct((-F.col("n")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.groupBy("text_sha256").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    if not spark.catalog.tableExists(index):
        spark.sql(
            f"CREATE TABLE {index} (text_sha256 STRING, doc_id {docs.schema['doc_id'].dataType.simpleString()}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS"
        )
    groups = staged(groups, "digest-groups")
    new = groups.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    new = staged(new.select("text_sha256", F.col("keep_id").alias("doc_id")), "new-digests").repartition(buckets, "text_sha256")
    new.write.format("parquet").mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index)
    # Whatever stays is what the index records, whether it was there before or is new.
    judged = groups.join(spark.table(index).hint("merge"), "text_sha256").select(
        "text_sha256",
        F.col("doc_id").alias("keep_id"),
        F.when(F.col("doc_id").eqNullSafe(F.col("keep_id")), F.col("keep_row")).alias("keep_row"),
        "group_size",
    )
    return rows, judged


def find_copies(docs: DataFrame, index: str, carry: list[str], buckets: int = 64) -> DataFrame:
    """Judge every row of ``docs`` by whether the index or another row holds the same text, and index new texts.

    ``index`` is a catalog table with a row for each known text, bucketed and sorted by digest; it is created if
    absent. New digests meet it in a sort-merge anti join that leaves the index where it lies, and are appended.
    Choose ``buckets`` when an index is created, so that one bucket fits a task, and keep to it.

    Of equal texts the longest original stays, then the smallest ``doc_id`` (NULL last), then the first of
    repeated rows. A text that the index knew stays with the document recorded there and its copies are dropped; a
    document that the index itself records stays, so a batch may be repeated after a stop. An empty ``docs`` gives
    an empty result.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``text_sha256``, ``keep_id`` (the document that
    stays), ``group_size`` (rows of ``docs`` with this text) and ``kept``.
    """
    rows, groups = _indexed(docs, index, carry, buckets)
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept")
    return rows.join(groups, "text_sha256").select("row", "doc", "text_sha256", "keep_id", "group_size", kept)


def without_copies(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_copies`` keeps."""
    rows, groups = _indexed(docs, index, docs.columns, buckets)
    return rows.join(groups.select(F.col("keep_row").alias("row")), "row", "left_semi").select("doc.*")
