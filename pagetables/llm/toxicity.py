"""Toxicity of documents as an ordered severity grade."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.ordinal import OrdinalModel, fit_grades, graded_sample, score_grades


def fit_severity(docs: DataFrame, labels: DataFrame, per_grade: int = 4000,
                 id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Learn severity from at most ``per_grade`` labelled documents of each grade.

    ``labels`` has ``doc_id`` and ``toxic``, 0 for clean documents. Grades above 1 are learned as they
    are. Labels of 0 and 1 don't say how toxic a document is. Then a first fit of the two classes
    ranks the toxic ones by their evidence, and the weaker half gets grade 1, the stronger one 2.
    """
    ratings = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("grade"))
    top = labels.agg(F.max("toxic")).first()[0] or 0
    slots, values, sizes, grades, costs = graded_sample(docs, ratings, max(top, 1) + 1, per_grade, True,
                                                        id_col, text_col)
    model, evidence = fit_grades(slots, values, sizes, grades, costs, lower=True)
    if top != 1 or not grades.any():
        return model
    strong = evidence > np.median(evidence[grades == 1])
    return fit_grades(slots, values, sizes, grades * (1 + strong), costs, lower=True)[0]


def grade_toxicity(docs: DataFrame, model: OrdinalModel, least: float = 0.2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of each document, up to the highest grade learned, and whether it is toxic.

    ``p_toxic`` is the probability of a severity over 0, and ``toxic`` tells if it reaches
    ``least``; the default suits a missed document that costs four times a false alarm. A null
    text or one without words has severity 0. Returns a row for each row of ``docs``, without its
    other columns.
    """
    return (score_grades(docs, model, "expected_severity", "p_toxic", id_col, text_col)
            .withColumn("toxic", F.col("p_toxic") >= least))


def find_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and grade all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grade_toxicity(docs, fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
