"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and is stored before the next one starts:
documents of low quality go, of each group of near copies one stays, documents with a benchmark
passage go, personal data is replaced, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import decontamination, jaccard, packing, quality, surrogates
from pagetables.llm.components import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.drop_low_quality(docs, quality.fit_quality(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    return jaccard.keep_first_of_group(docs, jaccard.similar_groups(docs))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents with a passage of ``benchmark``."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates for personal data and secrets into the texts, and count their characters."""
    replaced = surrogates.replace_personal_data(docs, entities_col=None)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, each piece with its place in a sequence of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_leaks),
    ("pii_surrogates", replace_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
