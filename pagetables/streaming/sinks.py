"""Stream sinks: an idempotent key upsert into a bucketed Parquet table, and the driver loop.

The upsert table is partitioned by a hash bucket of the key. A micro-batch rewrites only the
buckets its keys fall in (dynamic partition overwrite): existing rows of those buckets whose
key is not updated are kept, updated keys take their new row. Replaying a micro-batch after a
failure writes the same rows again, so the sink is idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from pagetables.session import materialize

BUCKET = "__bucket"


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Current rows of an upsert table (without the bucket column); empty if absent."""
    try:
        stored = StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])
        df = spark.read.schema(stored).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.drop(BUCKET)


def upsert_batch(path: str, keys: list[str], buckets: int = 64):
    """``foreachBatch`` function that upserts each micro-batch's rows into ``path`` by key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The micro-batch is read three times below; keep it instead of recomputing it.
        batch = batch.persist()
        updates = batch.withColumn(BUCKET, _bucket(keys, buckets))
        schema = StructType(list(batch.schema.fields))
        touched = updates.select(BUCKET).distinct()
        existing = (read_table(spark, path, schema)
                    .withColumn(BUCKET, _bucket(keys, buckets))
                    .join(touched, BUCKET, "left_semi")
                    .join(updates.select(*keys), keys, "left_anti"))
        merged = materialize(existing.unionByName(updates))
        # One writer per bucket: each touched bucket is replaced by one file, not one per task.
        (merged.repartition(BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
        batch.unpersist()

    return write


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; raises if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
