"""The corpus operators applied to the corpus tables of a folder: ``documents``, ``labels``, ``embeddings`` and others."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.llm.centroids import cluster_vectors
from monthly_lake.llm.embedding_dedup import find_near_vectors
from monthly_lake.llm.exact_dedup import find_copies
from monthly_lake.llm.hidden_markov import score_texts
from monthly_lake.llm.languages import detect_languages, learn_languages
from monthly_lake.llm.line_dedup import drop_repeated_lines
from monthly_lake.llm.mixing import mix_to_targets
from monthly_lake.llm.pieces import encode_texts
from monthly_lake.llm.quality import fit_rules, score_quality
from monthly_lake.llm.ranked_search import rank_documents
from monthly_lake.llm.simhash import find_near_copies
from monthly_lake.llm.tokens import tokenize_to_files
from monthly_lake.llm.url_filter import filter_urls

#: Share of tokens that each language is to have in a training corpus.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

#: Host, path and verdict of the listed parts of the web.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def trusted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, domain``: the declared language of the documents that were labelled good; others may be wrong."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return _table(spark, folder, "documents").select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its exact copies, after indexing all in a new index."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_copies(docs, f"text_digests_{uuid.uuid4().hex}", ["doc_id"])
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document in a corpus with the target share of each language."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    mix = mix_to_targets(docs, trusted_languages(spark, folder), LANGUAGE_TARGETS, ["doc_id"])
    return mix.select("doc.doc_id", "n_tokens", "domains", "rate", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place holds already."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, ["doc_id"]).select("doc.doc_id", "text", "n_lines", "n_removed")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate links and group of every embedding."""
    found = find_near_vectors(_table(spark, folder, "embeddings"), ["vec_id"])
    return found.select("doc.vec_id", "n_links", "component_id", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones; the others are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("quality").alias("good"))
    scored = score_quality(docs, fit_rules(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = filter_urls(_table(spark, folder, "pages").select("page_id", "url"), rules, ["page_id"])
    return found.select("doc.page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = find_near_copies(_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    return found.select("doc.doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The five best segmentations of every document into pieces and their costs, the next best ones as changes to the best."""
    docs = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"), ways=5)
    pieces = F.col("pieces")
    return docs.select(
        "doc_id", F.size(pieces["ids"]).alias("n_tokens"), pieces["ids"].alias("ids"), pieces["cost"].alias("cost"),
        F.get(pieces["next_best"], 0)["cost"].alias("next_cost"), pieces["round_trip"].alias("round_trip"),
        pieces["next_best"].alias("next_best"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The place, length and checksum of every document in packed token files, read back from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokenize_to_files(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, any_case=True, signs_apart=True)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model of six sevenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = score_texts(docs, fold(F.col("doc_id"), 7) == 2, ["doc_id"])
    return found.select("doc.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the declared ones of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = detect_languages(docs, learn_languages(docs.where(~held_out)), ["doc_id"])
    return found.select("doc.doc_id", (fold(F.col("doc.doc_id"), 5) == 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 parts, after ten rounds with eight centroids."""
    found = cluster_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), ["vec_id"])
    return found.select("doc.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, where its text may have come from."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
