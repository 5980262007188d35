"""The best documents for each of a set of search texts, ranked by the terms they share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthly_lake.llm.staging import numbered, staged

#: What a byte becomes before a text is split: only A-Z change case, and all other ASCII signs but digits separate terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Bytes of a text that are split at a time.
BYTES_AT_ONCE = 1 << 20
#: Bytes of search texts whose terms tasks hold at a time; more of them are searched for in further passes.
SEARCH_BYTES = 16_000_000
#: How much a document's length counts, in hundredths, and how soon repeated terms stop adding to its score.
LENGTH_SHARE, SATURATION = 75, 8


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in their order, in lists that each cover about ``BYTES_AT_ONCE``."""
    text, start = (text or b"").translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Search(NamedTuple):
    """A search text: its different terms, the rarest first, and how often it holds each."""

    item: int
    terms: np.ndarray
    repeats: np.ndarray


class Postings:
    """The documents of one batch by the terms that they hold, with what each term adds to a document's score."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, added: np.ndarray, documents: int):
        order = np.argsort(term, kind="stable")
        self.documents = documents
        self._doc, self._added = doc[order], added[order]
        self._terms, self._starts = np.unique(term[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(order))
        self._most = np.maximum.reduceat(self._added, self._starts) if len(order) else self._added

    def scores(self, search: Search, k: int, least: int) -> np.ndarray:
        """The score of every document that may be among the ``k`` best and reach ``least``; 0 or less than that for others.

        Terms are taken one after another, the rarest first. A document gets an accumulator at the first term it holds,
        until all remaining terms together add less than the k-th best partial score. From then on only
        documents that have one are followed, to their exact scores.
        """
        scores = np.zeros(self.documents, np.int64)
        if not len(self._terms):
            return scores
        place = np.minimum(np.searchsorted(self._terms, search.terms), len(self._terms) - 1)
        here = self._terms[place] == search.terms
        place, repeats = place[here], search.repeats[here]
        left = np.cumsum((self._most[place] * repeats)[::-1])[::-1]
        opening = True
        for at, times, bound in zip(place.tolist(), repeats.tolist(), left.tolist(), strict=True):
            if opening and self.documents > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            opening = opening and bound >= least
            span = slice(self._starts[at], self._ends[at])
            docs, added = self._doc[span], self._added[span] * times
            if not opening:
                followed = scores[docs] > 0
                docs, added = docs[followed], added[followed]
            scores[docs] += added
        return scores


def _best(ids: pa.Array, scores: np.ndarray, k: int) -> tuple[pa.Array, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids; of equal scores, the smallest ids, NULL last."""
    chosen = np.flatnonzero(scores > 0)
    if len(chosen) > k:
        chosen = chosen[scores[chosen] >= np.partition(scores[chosen], -k)[-k]]
    some = ids.take(pa.array(chosen))
    order = np.lexsort((some.fill_null(0).to_numpy(zero_copy_only=False), some.is_null().to_numpy(zero_copy_only=False), -scores[chosen]))[:k]
    return some.take(pa.array(order)), scores[chosen][order]


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, times`` of every document with a term: which of the numbered terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    kind = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def count(batches):
        known = shared.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                n, held = 0, Counter()
                for words in terms_of(text.as_py()):
                    n += len(words)
                    found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                    held.update(dict(zip(*(x.tolist() for x in np.unique(found[found >= 0], return_counts=True)), strict=True)))
                lengths.append(n)
                terms.append(list(held))
                times.append(list(held.values()))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, kind.types[2]), pa.array(times, kind.types[3])]
            yield pa.RecordBatch.from_arrays(columns, schema=kind)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")
    return staged(counted.where("n_terms > 0"), "search-terms")


def _search(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each part of the corpus for each of a bounded set of items."""
    texts = [Counter(term for terms in terms_of(text.as_py()) for term in terms) for text in items["text"]]
    numbers = {term: n for n, term in enumerate(dict.fromkeys(term for text in texts for term in text))}
    counted = _term_counts(docs, numbers)
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    by_term = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[by_term["term"].to_numpy()] = by_term["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    searches = []
    for item, text in zip(items["row"].to_pylist(), texts, strict=True):
        terms = np.array([numbers[term] for term in text], np.int64)
        order = np.lexsort((terms, holding[terms]))
        searches.append(Search(item, terms[order], np.array(list(text.values()), np.int64)[order]))
    shared = docs.sparkSession.sparkContext.broadcast((weights, searches))
    kind = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def rank(batches):
        weights, searches = shared.value
        best = {search.item: (pa.array([], pa.int64()), np.zeros(0, np.int64)) for search in searches}
        for batch in batches:
            terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
            length = 100 - LENGTH_SHARE + (LENGTH_SHARE * batch["n_terms"].to_numpy() * documents) // all_terms
            added = weights[terms] * ((1_000_000_000 * times) // (1000 * times + SATURATION * length[doc]))
            postings = Postings(doc, terms, added, batch.num_rows)
            for search in searches:
                ids, scores = best[search.item]
                found = postings.scores(search, k, int(scores[-1]) if len(scores) == k else 1)
                if found.any():
                    best[search.item] = _best(pa.concat_arrays([ids, batch["doc_id"]]), np.append(scores, found), k)
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), ids, pa.array(scores)], schema=kind)

    return counted.mapInArrow(rank, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of all ``docs`` (``doc_id, text``) for the text of each row of ``items`` (``item_id, text``).

    A term is a run of digits, letters and non-ASCII characters; only A-Z are lower-cased. Each term of the item that a
    document holds adds to its score: more if few documents hold it, if this one does often, and if it is short. A
    term that the item repeats counts as often. Each task ranks its documents with a bounded number of
    accumulators (see ``Postings.scores``) and hands on its ``k`` best; scores are exact whole numbers.

    NULL, empty texts and texts without terms match nothing. Rows of ``items`` are searched for one by one, also equal
    ones; equal documents rank side by side. Of equal scores the smallest ``doc_id`` (a whole number) comes first, NULL
    last. Other columns are ignored. Without documents or items the result is empty.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: up to ``k`` rows for each item.
    """
    rows = numbered(items, ["item_id"], "search-items", text=items["text"].cast("binary"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + size // SEARCH_BYTES
    found = None
    for n in range(passes):
        part = _search(docs, rows.where(F.col("row") % passes == n).select("row", "text").toArrow(), k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(rows.select(F.col("row").alias("item"), "doc"), "item").select("doc.item_id", "rank", "doc_id", "score")
