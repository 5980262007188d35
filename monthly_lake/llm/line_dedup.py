"""Removal of passages that repeat, in one document or across documents, found by windows of consecutive lines."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import numbered, staged

#: Lines also end after these characters and a space, so that passages are found inside long paragraphs.
SENTENCE_ENDS = (".", "!", "?", "…")
#: Two keyed 64-bit hashes make one of 128 bits.
HASH_KEYS = ("repeated lines 1", "repeated lines 2")


def text_lines(text: str) -> list[str]:
    """The text's lines, cut at sentence ends. One character, a line break or a space, is between two lines."""
    for end in SENTENCE_ENDS:
        text = text.replace(f"{end} ", f"{end}\n")
    return text.split("\n")


def without_lines(text: str, gone: set[int]) -> str:
    """The text without the lines at the places ``gone``; those left stay in their paragraphs."""
    lines, kept, between = text_lines(text), [], ""
    ends = accumulate(len(line) + 1 for line in lines)
    for i, (line, end) in enumerate(zip(lines, ends, strict=True)):
        if i not in gone:
            kept += [between, line] if kept else [line]
            between = ""
        if between != "\n":
            between = text[end - 1 : end]
    return "".join(kept)


def line_windows(texts: list[str], window: int, long: int) -> tuple[np.ndarray, ...]:
    """Every window in the texts: the text's index, the first line's place, the number of lines and two hashes."""
    split = [text_lines(text) for text in texts]
    lines = [line for some in split for line in some]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    text = np.repeat(np.arange(len(split)), sizes)
    pos = np.arange(len(lines)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = np.fromiter((line.count(" ") + 1 for line in lines), np.int64, len(lines))
    size, total = np.full(len(lines), window), np.zeros(len(lines), np.int64)
    for k in range(window - 1):
        total[: len(lines) - k] += words[k:]
        size = np.where((total >= long) & (size == window), k + 1, size)
    column, hashes = np.array(lines, dtype=object), []
    for key in HASH_KEYS:
        each = pd.util.hash_array(column, hash_key=key, categorize=False)
        whole = np.zeros(len(lines), np.uint64)
        for k in range(window):
            whole *= np.uint64(0x9E3779B97F4A7C15)
            whole[: len(lines) - k] += np.where(size > k, np.roll(each, -k), np.uint64(0))[: len(lines) - k]
        hashes.append(whole.view(np.int64))
    fits = pos + size <= sizes[text]
    return tuple(a[fits] for a in (text, pos.astype(np.int32), size.astype(np.int32), *hashes))


def drop_repeated_lines(docs: DataFrame, carry: list[str], window: int = 3, long: int = 25) -> DataFrame:
    """Remove every later occurrence of ``window`` or more consecutive lines from the texts.

    A line ends at a line break or a sentence end. Fewer lines are enough if they have ``long`` words together, as a
    passage of that length doesn't recur by chance.

    The first occurrence stays: that in the smallest ``doc_id`` (NULL last), then the first row, then the highest
    place in the text. Windows overlap, so a longer repeated passage is covered by several and goes as a whole, but
    for sentences that it holds only in part; a line is removed if any later occurrence covers it, unless it belongs
    to the same window's first occurrence. Lines are compared exactly, by 128 bits of hash. Texts without a whole
    window stay as they are, NULL counts as empty, and an empty ``docs`` gives an empty result.

    Windows are counted with pre-aggregation, and one that very many documents share is split over tasks when it
    is joined back, so no task gathers its occurrences.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``text``, ``n_lines`` and ``n_removed``.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = numbered(docs, carry, "texts", doc_id=docs["doc_id"], text=text)

    id_type = rows.schema["doc_id"].dataType.simpleString()

    def windows(batches):
        for batch in batches:
            text, *columns = line_windows(batch["text"].to_pylist(), window, long)
            ids = [batch[name].take(pa.array(text)) for name in ("row", "doc_id")]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["row", "doc_id", "pos", "size", "h1", "h2"])

    found = rows.select("row", "doc_id", "text").mapInArrow(windows, f"row long, doc_id {id_type}, pos int, size int, h1 long, h2 long")
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "pos", "size")
    repeated = found.groupBy("h1", "h2").agg(F.min(at).alias("first"), F.count("*").alias("times")).where("times > 1")
    repeated = repeated.select("h1", "h2", F.col("first.row").alias("first"), F.col("first.pos").alias("first_pos"), "first.size")
    repeated = staged(repeated, "repeated-lines")

    later = found.select("row", "pos", "h1", "h2").join(repeated, ["h1", "h2"]).where("row != first OR pos != first_pos")
    start = F.when(F.col("row") == F.col("first"), F.greatest("pos", F.col("first_pos") + F.col("size"))).otherwise(F.col("pos"))
    covered = later.select("row", F.explode(F.filter(F.sequence("pos", F.col("pos") + F.col("size") - 1), lambda p: p >= start)).alias("line"))
    covered = covered.groupBy("row").agg(F.collect_set("line").alias("gone"))

    @F.arrow_udf("struct<text:string,n_lines:int>")
    def shortened(texts: pa.Array, gone: pa.Array) -> pa.Array:
        left, sizes = [], []
        for text, places in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
            left.append(without_lines(text, set(places)) if places else text)
            sizes.append(len(text_lines(text)))
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(sizes, pa.int32())], ["text", "n_lines"])

    cut = rows.join(covered, "row", "left").select("row", "doc", "gone", shortened("text", "gone").alias("left"))
    return cut.select("row", "doc", "left.text", "left.n_lines", F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
