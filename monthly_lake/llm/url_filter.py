"""Allow and block lists for URLs: a blocked Bloom filter in front of an exact join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in a block: each listed key sets its bits within one such block, a processor's cache line.
BLOCK_WORDS = 8
#: Bits that each key sets, one in each word of its block.
BITS_PER_KEY = 12


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def _positions(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For hashed keys, the first word of each one's block and the bit that it sets in each word of the block."""
    keys = keys.astype(np.uint64)
    block = (keys >> np.uint64(32)) % np.uint64(blocks)
    salts = np.random.default_rng(8).integers(1, 1 << 63, BLOCK_WORDS, dtype=np.uint64) | np.uint64(1)
    bits = np.uint64(1) << ((keys[:, None] * salts) >> np.uint64(58))
    return block.astype(np.int64), bits


def build_filter(keys: DataFrame, max_bytes: int = 64 << 20) -> np.ndarray:
    """A blocked Bloom filter, ``(blocks, words)``, of the 64-bit hashes in column ``h``.

    Tasks build parts and Spark joins them block by block, so only the finished filter reaches the driver. Its size
    follows the number of keys up to ``max_bytes``; a fuller filter passes more false hits but never misses.
    """
    blocks = int(min(max_bytes // (8 * BLOCK_WORDS), max(1, keys.count() * BITS_PER_KEY // (64 * BLOCK_WORDS) + 1)))

    def part(batches):
        for batch in batches:
            block, bits = _positions(batch["h"].to_numpy(), blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), *[pa.array(bits[:, w].view(np.int64)) for w in range(BLOCK_WORDS)]],
                names=["block", *[f"w{w}" for w in range(BLOCK_WORDS)]],
            )

    words = [f"w{w}" for w in range(BLOCK_WORDS)]
    rows = keys.select("h").mapInArrow(part, "block long, " + ", ".join(f"{w} long" for w in words))
    table = np.zeros((blocks, BLOCK_WORDS), dtype=np.uint64)
    found = rows.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).toArrow()
    if found.num_rows:
        values = np.stack([found[w].to_numpy() for w in words], axis=1)
        table[found["block"].to_numpy()] = values.view(np.uint64)
    return table


def may_be_listed(h: Column, table: np.ndarray, spark) -> Column:
    """Whether the filter may hold a hash: always true for a listed key, rarely for others."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        block, bits = _positions(hashes.to_numpy(zero_copy_only=False), len(shared.value))
        return pa.array(((shared.value[block] & bits) == bits).all(axis=1))

    return passes(h)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``host, path, rule, verdict`` for every different pair of ``host`` and ``path`` in ``urls``.

    ``rules`` lists ``host, path, verdict``. A rule fits its host and all subdomains where the path starts with the
    rule's; the longest fitting rule decides, and of equally long ones that with the longer host. A URL that no rule
    fits gets ``default``. Rules with a NULL part are ignored; of two verdicts for one rule ``block`` counts.

    Each URL gives the canonical keys under which a rule could list it: its host's suffixes with its path's prefixes
    of the lengths that the list has. The Bloom filter drops almost all keys that are not listed, before the
    exact join with the list. A host that very many pages share is judged once for each of its paths.
    """
    spark = urls.sparkSession
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    key = F.concat("host", F.lit("/"), "path")
    listed = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), key.alias("key"), "verdict")
    table = build_filter(listed.select(F.xxhash64("key").alias("h")))
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("path")))).first()[0] or []

    urls = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = urls.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    keys = keys.select("host", "path", F.explode("prefixes").alias("prefix"), "suffix")
    keys = keys.select("host", "path", F.concat("suffix", F.lit("/"), "prefix").alias("key"))
    hits = keys.where(may_be_listed(F.xxhash64("key"), table, spark)).join(listed, "key")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "rule", "verdict")).alias("best"))
    judged = urls.join(best, ["host", "path"], "left")
    return judged.select("host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, carry: list[str], default: str = "allow") -> DataFrame:
    """``judge_urls`` for every row of ``pages`` (column ``url``; NULL or without ``://``: empty host and path).

    Returns ``doc`` (a struct of the ``carry`` columns), ``host``, ``path``, ``rule`` and ``verdict``; equal rows each
    have theirs, and an empty table gives an empty result.
    """
    doc = F.struct(*[pages[f"`{c}`"] for c in carry]).alias("doc")
    rows = pages.select(doc, url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"))
    return rows.join(judge_urls(rows, rules, default), ["host", "path"]).select("doc", "host", "path", "rule", "verdict")
