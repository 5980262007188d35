"""From raw documents to token ids for training, in five stages.

``run(spark, folder)`` applies them to the table ``documents`` of a folder. Each stage's result is written to the
shared folder and read again as the next one's input, so a stage that fails is the only one to repeat. Whoever calls
the stages one by one must save each result before calling the next.
"""

from __future__ import annotations

import uuid
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.llm.exact_dedup import without_copies
from monthly_lake.llm.mixing import mixed
from monthly_lake.llm.pieces import encode_texts
from monthly_lake.llm.quality import fit_rules, score_quality
from monthly_lake.llm.queries import LANGUAGE_TARGETS, fold, tokenizer_file, trusted_languages
from monthly_lake.llm.simhash import without_near_copies
from monthly_lake.llm.staging import StagedTables, staged

#: What the last stage has staged. Its result is saved before the next stage begins, which then removes these tables.
_spent = StagedTables()


def _stage(function):
    """Remove what the stage before has staged, and note what this one stages."""

    @wraps(function)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _spent.remove()
        with _spent:
            return function(spark, docs, sf_dir)

    return stage


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold(F.col("doc_id"), 3) != 1)
    ensemble = fit_rules(docs, labels.select("doc_id", F.col("quality").alias("good")))
    return score_quality(docs, ensemble, "_quality").where("_quality >= 0.5").drop("_quality")


@_stage
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal text."""
    return without_copies(docs, f"pipeline_digests_{uuid.uuid4().hex}")


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with fingerprints at three or fewer bits."""
    return without_near_copies(docs, words=3, max_bits=3)


@_stage
def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that each language has its target share of tokens; one that is drawn twice is there twice."""
    return mixed(docs, trusted_languages(spark, sf_dir), LANGUAGE_TARGETS)


@_stage
def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their texts as ids of a SentencePiece model's pieces."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("SentencePiece encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
