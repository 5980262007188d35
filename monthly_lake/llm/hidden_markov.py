"""A hidden Markov language model of a corpus, and the probability that it gives to texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import numbered, staged

#: Frequent words whose counts every task holds; the counts of all others are joined.
COMMON_WORDS = 1 << 16
#: Symbols of the model: the most frequent words, then the end of a text, then one that stands for every other word.
MODEL_WORDS = 1 << 13
#: Different words that a task counts before it passes their counts on.
WORDS_AT_ONCE = 1 << 20
#: In training, texts are cut into sequences of so many symbols, and so many symbols are taken at a time.
SEQUENCE = 512
SYMBOLS_AT_ONCE = 1 << 19


def text_words(text: str | None) -> list[bytes]:
    """The words between white space, with A-Z as a-z."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all of column ``text``, first within each task. Words are UTF-8 text."""
    kind = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text_words(text.as_py()))
                if len(seen) >= WORDS_AT_ONCE:
                    yield from counted(seen)
                    seen = Counter()
        yield from counted(seen)

    def counted(seen):
        words, times = list(seen), list(seen.values())
        for start in range(0, len(words), 50_000):
            some = pa.array(words[start : start + 50_000], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([some, pa.array(times[start : start + 50_000], pa.int64())], schema=kind)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class HiddenMarkov:
    """``start``: the first state's probabilities; ``move``: from each state (row) to the next; ``emit``: of each symbol
    (row) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def initial(states: int, frequency: np.ndarray, seed: int) -> HiddenMarkov:
        """States that tend to last, with symbol frequencies that differ at random."""
        random = np.random.default_rng(seed)
        emit = (frequency[:, None] + 1) * random.gamma(1.0, 1.0, (len(frequency), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return HiddenMarkov(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    def likelihood(self, texts: Steps) -> np.ndarray:
        """Natural log likelihood of each sequence, exactly, by the scaled forward recursion."""
        scales, alpha = np.empty(len(texts.symbols)), self.start[None]
        for t, (here, n) in enumerate(texts.steps()):
            alpha = self.emit[texts.symbols[here]] * (alpha[:n] @ self.move if t else alpha)
            scales[here] = scale = alpha @ np.ones(len(self.start))
            alpha /= scale[:, None]
        found = np.empty(len(texts.order))
        found[texts.order] = np.bincount(texts.sequence(), np.log(scales), len(found))
        return found

    def expected_counts(self, texts: Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch: how often each state is expected at a start, after each state, and with each symbol."""
        emitted = self.emit[texts.symbols]
        alphas, steps = np.empty_like(emitted), list(texts.steps())
        alpha = self.start[None]
        for t, (here, n) in enumerate(steps):
            alpha = np.multiply(emitted[here], alpha[:n] @ self.move if t else alpha, out=alphas[here])
            scale = (alpha @ np.ones(len(self.start)))[:, None]
            alpha /= scale
            emitted[here] /= scale
        moves, beta = np.zeros_like(self.move), np.ones((len(texts.order), len(self.start)))
        for (here, n), (before, _) in zip(steps[:0:-1], steps[-2::-1], strict=True):
            after = emitted[here]
            after *= beta[:n]
            alphas[here] *= beta[:n]
            moves += alphas[before][:n].T @ after
            np.matmul(after, self.move.T, out=beta[:n])
        alphas[steps[0][0]] *= beta
        by_symbol = np.stack([np.bincount(texts.symbols, state, len(self.emit)) for state in alphas.T], axis=1)
        return alphas[steps[0][0]].sum(axis=0), moves * self.move, by_symbol


class Steps:
    """Sequences laid out step by step: the first symbols of all, then the second of those that have one, and so on.

    They are ordered longest first, so each step belongs to the first few of the step before.
    """

    def __init__(self, arrays: list[np.ndarray]):
        sizes = np.array([len(a) for a in arrays], dtype=np.int64)
        self.order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[self.order]
        self.running = np.searchsorted(-sizes[self.order], -np.arange(sizes.max()), side="left")
        places = np.concatenate([starts[:n] + t for t, n in enumerate(self.running)])
        self.symbols = np.concatenate(arrays)[places].astype(np.int64)

    def steps(self) -> Iterator[tuple[slice, int]]:
        end = 0
        for n in self.running.tolist():
            yield slice(end, end + n), n
            end += n

    def sequence(self) -> np.ndarray:
        """The sequence, by its rank in ``order``, that each symbol belongs to."""
        return np.concatenate([np.arange(n) for n in self.running])


def _expect(encoded: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """One round of Baum-Welch: tasks count their texts, Spark adds the counts up symbol by symbol."""
    states, symbols = len(model.start), len(model.emit)
    kind = pa.schema([("symbol", pa.int32()), *[(f"s{k}", pa.float64()) for k in range(states)]])

    def count(batches):
        total = [np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states))]

        def add(parts):
            for old, new in zip(total, model.expected_counts(Steps(parts)), strict=True):
                old += new

        parts, held = [], 0
        for batch in batches:
            for text in batch["symbols"]:
                ids = np.frombuffer(text.as_py(), "<u2")
                for at in range(0, len(ids), SEQUENCE):
                    parts.append(ids[at : at + SEQUENCE])
                    held += len(parts[-1])
                    if held >= SYMBOLS_AT_ONCE:
                        add(parts)
                        parts, held = [], 0
        if parts:
            add(parts)
        # Rows below 0 hold the moves from each state, and the last of them the starts.
        table = np.concatenate([total[2], total[1], total[0][None]])
        names = np.concatenate([np.arange(symbols), -1 - np.arange(states + 1)]).astype(np.int32)
        used = table.any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(names[used]), *[pa.array(c) for c in table[used].T]], schema=kind)

    sums = [F.sum(f"s{k}").alias(f"s{k}") for k in range(states)]
    rows = encoded.select("symbols").mapInArrow(count, "symbol int, " + ", ".join(f"s{k} double" for k in range(states)))
    found = rows.groupBy("symbol").agg(*sums).toArrow()
    table = np.full((symbols + states + 1, states), 1e-3)  # nothing is impossible
    at = found["symbol"].to_numpy()
    table[np.where(at < 0, symbols - 1 - at, at)] += np.stack([found[f"s{k}"].to_numpy() for k in range(states)], axis=1)
    emit, move, start = table[:symbols], table[symbols:-1], table[-1]
    return HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_texts(docs: DataFrame, held_out: Column, carry: list[str], states: int = 8, rounds: int = 6, seed: int = 3) -> DataFrame:
    """The probability of every whole text under a hidden Markov model of the rows that aren't ``held_out``.

    A text is its words and one end. Its hidden states, learned by Baum-Welch over the whole training text, each have
    their own frequencies of the most frequent words; all other words share one symbol and are told apart by their own
    frequency, with one added, so every text has a probability above 0. NULL counts as empty text, which is only an end. Without training rows, frequencies are all equal.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (log10 of the probability by single tokens' frequencies, with one
    added) and ``score`` (log10 of the model's).
    """
    spark = docs.sparkSession
    chosen = docs.withColumn("text", F.coalesce(docs["text"], F.lit("")))
    counts = staged(count_words(chosen.where(~held_out)), "word-counts")
    different, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts = chosen.where(~held_out).count()
    total, different = total + texts, different + (texts > 0)
    # COMMON_WORDS bounds what reaches the driver and every task.
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    times = common["n"].to_numpy()
    in_model = min(MODEL_WORDS, len(times))
    end, other = in_model, in_model + 1
    rare_words, rare_total = different - (texts > 0) - in_model, total - texts - int(times[:in_model].sum())
    rare_base = log10(rare_total + rare_words + 1)
    ranks = {word.encode(): rank for rank, word in enumerate(common["word"].to_pylist())}
    shared = spark.sparkContext.broadcast((ranks, np.log10(times + 1.0)))
    result = "struct<symbols:binary,common:double,rare:double,n_common:long,n_rare:long,words:array<string>,times:array<int>>"

    @F.arrow_udf(result)
    def encoded(texts: pa.Array) -> pa.Array:
        (ranks, logs), rows = shared.value, []
        for text in texts:
            words = text_words(text.as_py())
            rank = np.fromiter(map(ranks.get, words, repeat(-1)), np.int64, len(words))
            rare = (rank < 0) | (rank >= in_model)
            left = Counter(words[k] for k in np.flatnonzero(rank < 0))
            rows.append({
                "symbols": np.append(np.where(rare, other, rank), end).astype("<u2").tobytes(),
                "common": float(logs[rank[rank >= 0]].sum()),
                "rare": float(logs[rank[rank >= in_model]].sum()),
                "n_common": int((rank >= 0).sum()),
                "n_rare": int(rare.sum()),
                "words": [word.decode() for word in left],
                "times": list(left.values()),
            })
        kind = pa.struct([
            ("symbols", pa.binary()), ("common", pa.float64()), ("rare", pa.float64()), ("n_common", pa.int64()),
            ("n_rare", pa.int64()), ("words", pa.list_(pa.string())), ("times", pa.list_(pa.int32())),
        ])
        return pa.array(rows, kind)

    rows = numbered(chosen, carry, "model-symbols", held_out=held_out, text=encoded(chosen["text"]))

    frequency = np.append(times[:in_model], [texts, rare_total]).astype(np.float64)
    model = HiddenMarkov.initial(states, frequency, seed)
    training = rows.where(~F.col("held_out")).select(F.col("text.symbols").alias("symbols"))
    for _ in range(rounds if texts else 0):
        model = _expect(training, model)

    @F.arrow_udf("double")
    def likelihood(symbols: pa.Array) -> pa.Array:
        arrays = [np.frombuffer(text.as_py(), "<u2") for text in symbols]
        if not arrays:
            return pa.array([], pa.float64())
        return pa.array(model.likelihood(Steps(arrays)) / log(10))

    pairs = rows.select("row", F.explode(F.arrays_zip("text.words", "text.times")).alias("w")).select("row", "w.words", "w.times")
    met = pairs.join(counts.withColumnRenamed("word", "words"), "words")
    met = met.groupBy("row").agg(F.sum("times").alias("met"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    logs, met_words = F.coalesce("logs", F.lit(0.0)), F.coalesce("met", F.lit(0))
    n_tokens = F.col("n_tokens")
    scored = rows.select(
        "row", "doc", "held_out", "text.common", "text.rare", "text.n_common", "text.n_rare",
        (F.length("text.symbols") / 2).cast("long").alias("n_tokens"), likelihood(F.col("text.symbols")).alias("path"),
    )
    return scored.join(met, "row", "left").select(
        "row",
        "doc",
        "held_out",
        "n_tokens",
        (F.col("n_common") + met_words + (1 if texts else 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + logs + log10(texts + 1) - n_tokens * log10(total + different + 1)).alias("base_score"),
        (F.col("path") + F.col("rare") + logs - F.col("n_rare") * rare_base).alias("score"),
    )
