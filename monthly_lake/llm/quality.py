"""Text quality scores from a sparse ensemble of rules, learned from labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import shared_folder, staged

#: What ``text_statistics`` measures. Shares lie between 0 and 1.
STATISTICS = (
    "words",  # number of words
    "word_length",  # mean, in bytes
    "distinct_words",  # share of different words
    "top_word",  # share of the most frequent word
    "stutter",  # share of words equal to the word before
    "odd_ends",  # share of words that end in neither a letter, a digit, a comma nor a full stop
    "no_letters",  # share of words without any letter or digit
    "line_words",  # mean number of words in a line
    "distinct_lines",  # share of different lines
    "capitals",  # share of A-Z among a-z and A-Z
    "digits",  # shares of all bytes that are not white space
    "marks",
    "beyond_ascii",
)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~(_CAPITAL | _SMALL | _DIGIT)
_PLAIN_ENDS = bytes(b for b in range(256) if b >= 128 or _CAPITAL[b] or _SMALL[b] or _DIGIT[b] or b in b",.")
_ALL_MARKS = bytes(np.flatnonzero(_MARK).tolist())


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a whole text; all 0 if it is NULL, empty or blank."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    count = np.zeros(256, dtype=np.int64)
    for start in range(0, len(data), 1 << 20):
        count += np.bincount(np.frombuffer(data[start : start + (1 << 20)], dtype=np.uint8), minlength=256)
    solid = int(count[~_SPACE].sum())
    letters = int(count[_CAPITAL | _SMALL].sum())
    tally = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    ends = bytes(word[-1] for word in words)
    bare = sum(times for word, times in tally.items() if not word.strip(_ALL_MARKS))
    return (
        float(n),
        solid / n,
        len(tally) / n,
        max(tally.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        len(ends.translate(None, _PLAIN_ENDS)) / n,
        bare / n,
        n / len(lines),
        len(set(lines)) / len(lines),
        int(count[_CAPITAL].sum()) / max(1, letters),
        int(count[_DIGIT].sum()) / solid,
        int(count[_MARK].sum()) / solid,
        int(count[128:].sum()) / solid,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_stats`` of its text's statistics."""
    kind = "struct<" + ",".join(f"{name}:double" for name in STATISTICS) + ">"

    @F.arrow_udf(kind)
    def measured(texts: pa.Array) -> pa.Array:
        values = np.array([text_statistics(t.as_py()) for t in texts], dtype=np.float64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in values.T], names=list(STATISTICS))

    return docs.withColumn("_stats", measured(docs["text"]))


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds on statistics and its weight."""

    bounds: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col("_stats")[name] <= at if side == "<=" else F.col("_stats")[name] > at for name, side, at in self.bounds]
        condition = tests[0]
        for test in tests[1:]:
            condition = condition & test
        return condition


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality as a column expression over ``_stats``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), F.lit(rule.weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


_BRANCH = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")


def tree_rules(description: str) -> set[tuple[tuple[str, str, float], ...]]:
    """Every path from a root of the described trees to a node below it, as a conjunction.

    Of several bounds on the same side of one statistic only the tightest stays.
    """
    rules, path = set(), []
    for line in description.splitlines():
        branch = _BRANCH.match(line)
        if not branch:
            continue
        indent, _, feature, side, at = branch.groups()
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), STATISTICS[int(feature)], side, float(at)))
        bounds: dict[tuple[str, str], float] = {}
        for _, name, on, value in path:
            tighter = min if on == "<=" else max
            bounds[name, on] = tighter(bounds.get((name, on), value), value)
        rules.add(tuple(sorted((name, on, value) for (name, on), value in bounds.items())))
    return rules


def fit_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001
) -> RuleEnsemble:
    """Learn a rule ensemble from the labelled documents (``labels``: ``doc_id``, ``good`` 0 or 1).

    It learns from a sample of at most ``max_rows`` labels, chosen by a hash of ``doc_id``. A random forest over the
    text statistics proposes rules, its paths; a logistic regression with an L1 penalty weights them, and rules of
    weight 0 go. Rows with a NULL id or label teach nothing. With labels of one kind or none, the ensemble has no
    rules and gives every text that share (0.5 without any).
    """
    shared_folder(docs.sparkSession)
    chosen = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", F.col("good").cast("double").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = staged(with_statistics(texts).select("good", "_stats"), "quality-sample")
    good, n = sample.agg(F.sum("good"), F.count("*")).first()
    if not n or good in (0, n):
        share = good / n if n else 0.5
        return RuleEnsemble((), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    inputs = VectorAssembler(inputCols=[f"_stats.{name}" for name in STATISTICS], outputCol="features")
    forest = RandomForestClassifier(
        labelCol="good", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, maxBins=64, featureSubsetStrategy="onethird", seed=1
    )
    candidates = [Rule(bounds) for bounds in sorted(tree_rules(forest.fit(inputs.transform(sample)).toDebugString))]
    if not candidates:
        return RuleEnsemble((), float(np.log(good / (n - good))))
    held = F.array(*[rule.holds().cast("double") for rule in candidates])
    table = sample.select("good", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(labelCol="good", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100)
    model = lasso.fit(table)
    weights = model.coefficients.toArray()
    kept = tuple(Rule(rule.bounds, float(w)) for rule, w in zip(candidates, weights, strict=True) if w)
    return RuleEnsemble(kept, float(model.intercept))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, name: str = "score") -> DataFrame:
    """``docs`` with the quality of its texts, from 0 to 1, in column ``name`` (replacing one of that name)."""
    measured = with_statistics(docs)
    return measured.withColumn(name, ensemble.score()).drop("_stats")
