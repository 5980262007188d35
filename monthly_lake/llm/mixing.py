"""Mixing a corpus to target weights over domains that are only known for some documents."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import numbered, staged

#: Words share this many buckets, which bounds the classifier's table whatever the vocabulary.
WORD_BUCKETS = 1 << 15
#: A text's words aren't independent: as a whole they count as evidence of at most so many.
EVIDENCE_WORDS = 12


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _log_table(rows: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Naive Bayes from the labelled rows: for each word bucket its log probability in each domain, less that of an
    unknown word, and the log prior of each domain."""
    taught = rows.join(labelled, rows["doc_id"] == labelled["label_id"])
    counts = taught.select("domain", F.explode(_words("text")).alias("word"))
    counts = counts.groupBy("domain", F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)).alias("bucket")).count()
    counts = staged(counts, "domain-words")
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    known = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    priors = [log((known.get(d, 0) + 1) / (sum(known.values()) + len(domains))) for d in domains]
    weights = []
    for d in domains:
        times = F.coalesce(F.max(F.when(F.col("domain") == d, F.col("count"))), F.lit(0))
        weights.append((F.log(times + 1) - log(totals.get(d, 0) + WORD_BUCKETS)))
    table = counts.groupBy("bucket").agg(*[w.alias(f"w{k}") for k, w in enumerate(weights)])
    unseen = [-log(totals.get(d, 0) + WORD_BUCKETS) for d in domains]
    return table, priors, unseen


def domain_posteriors(rows: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``row, n_tokens, p0, p1, ...``: how likely each numbered text belongs to each of ``domains``.

    Texts without words get the domains' shares among the labelled rows.
    """
    labelled = labelled.where("doc_id IS NOT NULL").where(F.col("domain").isin(domains))
    labelled = labelled.groupBy(F.col("doc_id").alias("label_id")).agg(F.min("domain").alias("domain"))
    table, priors, unseen = _log_table(rows, labelled, domains)
    words = rows.select("row", F.explode_outer(_words("text")).alias("word"))
    words = words.withColumn("bucket", F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)))
    # The table has a row for each word bucket at most, so its size is bounded.
    met = words.join(F.broadcast(table), "bucket", "left")
    sums = [F.sum(F.coalesce(f"w{k}", F.lit(unseen[k]))).alias(f"s{k}") for k in range(len(domains))]
    sums = met.groupBy("row").agg(F.count("word").alias("n_tokens"), *sums)
    n = F.greatest("n_tokens", F.lit(1))
    share = F.when(F.col("n_tokens") > 0, F.least(n, F.lit(EVIDENCE_WORDS)) / n).otherwise(0.0)
    scores = [F.lit(priors[k]) + share * F.col(f"s{k}") for k in range(len(domains))]
    sums = sums.select("row", "n_tokens", *[s.alias(f"s{k}") for k, s in enumerate(scores)])
    top = F.greatest(*[f"s{k}" for k in range(len(domains))]) if len(domains) > 1 else F.col("s0")
    odds = [F.exp(F.col(f"s{k}") - top) for k in range(len(domains))]
    total = sum(odds[1:], odds[0])
    return sums.select("row", "n_tokens", *[(o / total).alias(f"p{k}") for k, o in enumerate(odds)])


def _fit_rates(posteriors: DataFrame, targets: list[float], tolerance: float, max_steps: int) -> Column:
    """Nonnegative rates, as an expression over ``p0, p1, ...``, whose expected token totals come nearest the targets.

    Projected gradient descent on the squared relative errors of the domains' totals. Every rate starts at 1 and each
    step is one distributed sum; scaled by the totals, a step of 1 never overshoots. A rate depends on a document's
    posteriors and the steps so far, so the steps are all there is to keep.
    """
    k = len(targets)
    rate = F.lit(1.0)
    mass = [F.coalesce(F.sum(F.col("n_tokens") * F.col(f"p{d}")), F.lit(0.0)) for d in range(k)]
    totals = list(posteriors.agg(*mass).first())
    wanted = [t * sum(totals) for t in targets]
    now = totals
    for _ in range(max_steps):
        errors = [(now[d] - wanted[d]) / totals[d] if totals[d] > 0 else 0.0 for d in range(k)]
        if all(abs(now[d] - wanted[d]) <= tolerance * max(1.0, sum(totals)) for d in range(k)):
            break
        step = sum((F.col(f"p{d}") * errors[d] for d in range(1, k)), F.col("p0") * errors[0])
        rate = F.greatest(F.lit(0.0), rate - step)
        moved = [F.coalesce(F.sum(F.col("n_tokens") * F.col(f"p{d}") * rate), F.lit(0.0)) for d in range(k)]
        now = list(posteriors.agg(*moved).first())
    return rate


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    carry: list[str],
    tolerance: float = 1e-4,
    max_steps: int = 60,
    seed: int = 7,
) -> DataFrame:
    """Give every document a rate, so that the corpus drawn at these rates has the target share of tokens per domain.

    ``labelled`` (``doc_id, domain``) names the domain of some documents. It trains a classifier that gives every
    document, labelled or not, a share in each domain of ``targets``; the rates are fitted to those shares. The
    expected size stays that of the corpus. ``copies`` draws whole copies at the rate, by a hash of the row.
    Targets are scaled to add up to 1. A domain that no text belongs to stays empty, and the others come as near
    their targets as they can. NULL counts as empty text; an empty ``docs`` gives an empty result.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``n_tokens``, ``domains`` (name and share of each),
    ``rate`` and ``copies``.
    """
    domains = sorted(targets)
    weights = [targets[d] / sum(targets.values()) for d in domains]
    if min(weights) < 0:
        raise ValueError("targets must not be negative")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = numbered(docs, carry, "mixing-texts", doc_id=docs["doc_id"], text=text)
    posteriors = staged(domain_posteriors(rows, labelled, domains), "domain-posteriors")
    rate = _fit_rates(posteriors, weights, tolerance, max_steps)
    shares = F.array(*[F.struct(F.lit(d).alias("domain"), F.col(f"p{k}").alias("share")) for k, d in enumerate(domains)])
    rated = posteriors.select("row", "n_tokens", shares.alias("domains"), rate.alias("rate"))
    draw = F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rated = rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
    return rows.join(rated, "row").select("row", "doc", "n_tokens", "domains", "rate", "copies")


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The corpus drawn by ``mix_to_targets``: each row of ``docs``, with all its columns, as often as it was drawn."""
    drawn = mix_to_targets(docs, labelled, targets, docs.columns).where("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
