"""A quality classifier for documents, trained on graded ratings."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.ordinal import (CHUNK_BYTES, OrdinalModel, fit_grades, graded_sample,
                                    score_grades)
from pagetables.llm.tasks import map_batches, release_memory
from pagetables.llm.token_ids import chunks

#: 0: not worth training on; 1: well written but abusive; 2: good.
GRADES = 3


def fit_quality(docs: DataFrame, labels: DataFrame, per_grade: int = 4000,
                id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Learn from at most ``per_grade`` documents of each grade.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1; null toxic counts as 0).
    Without a rated document there is nothing to learn, which is an error.
    """
    ratings = labels.select(
        F.col("doc_id").alias("id"),
        F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
        .when(F.col("quality") == 1, 2).alias("grade"))
    sample = graded_sample(docs, ratings, GRADES, per_grade, False, id_col, text_col)
    return fit_grades(*sample, lower=False)[0]


def classify_quality(docs: DataFrame, model: OrdinalModel, least: float = 0.5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected grade of each document, and whether it is worth keeping.

    ``p_usable`` is the probability of a grade over 0, and ``kept`` tells if it reaches
    ``least``. A null text or one without words is not kept. Returns a row for each row of
    ``docs``, without its other columns.
    """
    return (score_grades(docs, model, "expected_grade", "p_usable", id_col, text_col)
            .withColumn("kept", F.col("p_usable") >= least))


def drop_low_quality(docs: DataFrame, model: OrdinalModel, least: float = 0.5,
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``classify_quality`` keeps, with all their columns."""
    release_memory()  # the sample that the model was fitted to is gone
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(batches):
        for batch in batches:
            for part in chunks(batch, text_col, CHUNK_BYTES):
                yield part.filter(pa.array(shared.value.tails(part[text_col])[:, 0] >= least))

    return map_batches(docs, good, docs.schema)


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and rate all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return classify_quality(docs, fit_quality(docs, labels))
