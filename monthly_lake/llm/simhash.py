"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import first_row, numbered, staged
from monthly_lake.operators.graph import connected_components

#: Shingles whose bits are counted at a time, which bounds the memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16
#: The 64 bits are cut into 32 segments of two.
SEGMENTS = 32
LOW_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, words: int) -> int:
    """A bit is 1 if it is set in over half of the XXH64 values of the text's shingles; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        count = len(tokens) - words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of the ``words``-word shingles (repeats count) as a signed 64-bit integer; A-Z count as a-z."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), words) for t in texts), pa.int64())

    return fingerprints(text)


def _segment_counts(bits: Column) -> Column:
    """The number of ones in each two-bit segment, written as 00, 01 or 11 in that segment's place.

    In this form the Manhattan distance of two count vectors is the number of bits in which they differ.
    """
    upper = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cells(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(each fingerprint's own grid cells, the cells one step up from them).

    The segments are cut into ``max_bits // 2 + 1`` parts: at a Manhattan distance of ``max_bits`` or less, one part
    at least differs by one step or none.
    """
    parts = max_bits // 2 + 1
    own, above = [], []
    for part in range(parts):
        first, last = SEGMENTS * part // parts, SEGMENTS * (part + 1) // parts
        mask = sum(3 << (2 * s) for s in range(first, last))
        mask -= (mask >> 63) << 64
        cell = F.col("counts").bitwiseAND(F.lit(mask))
        own.append(F.struct(F.lit(part).alias("part"), cell.alias("cell")))
        for s in range(first, last):
            low, high = (1 << (2 * s)), (2 << (2 * s))
            high -= (high >> 63) << 64
            up = F.when(cell.bitwiseAND(F.lit(low)) == 0, cell.bitwiseOR(F.lit(low))).when(
                cell.bitwiseAND(F.lit(high)) == 0, cell.bitwiseOR(F.lit(high))
            )
            above.append(F.when(up.isNotNull(), F.struct(F.lit(part).alias("part"), up.alias("cell"))))
    base = prints.select("bits", "counts", F.inline(F.array(*own)))
    steps = prints.select("bits", "counts", F.inline(F.filter(F.array(*above), lambda c: c.isNotNull())))
    return base, steps


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints (column ``bits``, no value twice) at ``max_bits`` or fewer bits.

    Each fingerprint becomes the vector of its segments' counts of ones. The Manhattan distance of two vectors is
    never above the number of differing bits, so a range join on the vectors' grid finds every pair; the bits
    themselves are compared last. Fingerprints are distinct here and few can lie within so few bits of one, so the
    pairs grow with the fingerprints, however many documents share them.
    """
    prints = prints.select("bits", _segment_counts(F.col("bits")).alias("counts"))
    base, steps = _cells(prints, max_bits)
    a = base.select("part", "cell", F.col("bits").alias("a"), F.col("counts").alias("a_counts"))
    b = base.withColumn("step", F.lit(False)).unionByName(steps.withColumn("step", F.lit(True)))
    b = b.select("part", "cell", "step", F.col("bits").alias("b"), F.col("counts").alias("b_counts"))
    near = (
        (F.col("step") | (F.col("a") < F.col("b")))
        & (F.bit_count(F.col("a_counts").bitwiseXOR(F.col("b_counts"))) <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    return a.join(b, ["part", "cell"]).where(near).select("a", "b")


def _grouped(docs: DataFrame, carry: list[str], words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(numbered rows with their fingerprints, one row per fingerprint with its group's first document)."""
    rows = numbered(docs, carry, "fingerprints", doc_id=docs["doc_id"], bits=fingerprint(docs["text"], words))
    prints = staged(rows.groupBy("bits").agg(F.min(first_row(F.col("doc_id"), F.col("row"))).alias("first")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(prints.select("bits"), max_bits), "a", "b")
    prints = prints.join(groups, prints["bits"] == groups["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    firsts = prints.groupBy("component").agg(F.min("first").alias("first"))
    return rows, staged(prints.select("bits", "component").join(firsts, "component").select("bits", "first"), "fingerprint-groups")


def find_near_copies(docs: DataFrame, carry: list[str], words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the rows of ``docs`` whose texts' fingerprints are linked, directly or through others.

    Two fingerprints link at ``max_bits`` or fewer differing bits. Texts of fewer than ``words`` words are one
    shingle; empty, blank and NULL texts share the fingerprint 0. Equal texts and repeated rows share a
    fingerprint and so a group. An empty ``docs`` gives an empty result.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``bits``, ``component_id`` (the group's smallest
    ``doc_id``; NULL only if it has none) and ``kept``, true for one row of each group: that with the smallest id.
    """
    rows, groups = _grouped(docs, carry, words, max_bits)
    return rows.join(groups, "bits").select(
        "row", "doc", "bits", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def without_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_near_copies`` keeps."""
    rows, groups = _grouped(docs, docs.columns, words, max_bits)
    return rows.join(groups.select("first.row").distinct(), "row", "left_semi").select("doc.*")
