"""Vectors in array columns: which of them can be used, and their numbers as one numpy table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType


def is_finite(vector: str) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
            ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id``, ``vector`` and ``others`` of the rows whose vector ``is_finite``."""
    kind = "array<float>" if df.schema[vector_col].dataType == ArrayType(FloatType()) else "array<double>"
    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"),
                      *others)
            .where(is_finite("vector")))


def as_table(column: pa.Array) -> np.ndarray:
    """The vectors as rows; all must have the same length."""
    sizes = np.asarray(pc.list_value_length(column), np.int64)
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError(f"vectors of different lengths: {sizes.min()} and {sizes.max()}")
    return np.asarray(column.flatten(), np.float64).reshape(len(sizes), sizes[0] if len(sizes) else 0)
