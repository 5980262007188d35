"""The corpus queries on a table with NULLs and repeated rows, against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import math
import os
import re
import uuid
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from monthly_lake.llm import exact_dedup, queries

BLANK = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def lower(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_copies(spark, odd):
    groups = defaultdict(list)
    for row in rows_of(odd, "documents"):
        groups[BLANK.sub("", row["text"] or "")].append((-len(row["text"] or ""), row["doc_id"]))
    expected = {
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for _, doc_id in members
    }
    found = queries.exact_copies(spark, odd).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_digests_meet_the_index_in_merge_joins(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    index = f"digests_{uuid.uuid4().hex}"
    found = exact_dedup.find_copies(docs, index, ["doc_id"], buckets=8)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    # What the index records decides, also on rows judged before.
    again = exact_dedup.find_copies(docs.unionByName(docs.selectExpr("doc_id + 2 AS doc_id", "text")), index, ["doc_id"], buckets=8)
    assert sorted((r.doc.doc_id, r.keep_id, r.kept) for r in again.collect()) == [(1, 1, True), (2, 2, True), (3, 1, False), (4, 2, False)]


def plain_verdict(url: str | None) -> tuple:
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
        host = lower(host)
    fitting = [
        (len(h) + len(p), h + p, verdict) for h, p, verdict in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_page_verdicts(spark, odd):
    expected = Counter((row["page_id"], *plain_verdict(row["url"])) for row in rows_of(odd, "pages"))
    assert Counter(map(tuple, queries.page_verdicts(spark, odd).collect())) == expected


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, odd):
    prints = {row["doc_id"]: fingerprint(row["text"]) for row in rows_of(odd, "documents")}
    group = {doc_id: doc_id for doc_id in prints}

    def root(doc_id):
        while group[doc_id] != doc_id:
            doc_id = group[doc_id]
        return doc_id

    ids = sorted(prints)
    for k, one in enumerate(ids):
        for other in ids[k + 1 :]:
            if (prints[one] ^ prints[other]).bit_count() <= 3:
                low, high = sorted((root(one), root(other)))
                group[high] = low
    found = queries.near_copies(spark, odd).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def test_likelihood_of_single_tokens(spark, odd):
    tokens = {row["doc_id"]: [*WORD.findall(lower(row["text"])), None] for row in rows_of(odd, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(t for doc_id, text in tokens.items() if not held_out[doc_id] for t in text)
    total, different = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in queries.document_likelihood(spark, odd).collect()}
    assert found.keys() == tokens.keys()
    for doc_id, text in tokens.items():
        row, base = found[doc_id], sum(math.log10((counts[t] + 1) / (total * 1.0 + different + 1)) for t in text)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[doc_id], len(text), sum(t in counts for t in text), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
