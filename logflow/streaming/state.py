"""Sinks for stateful stream results.

Aggregations in ``update`` mode emit the rows whose value changed in each
micro-batch. ``start_updates`` keeps one row per key in a Parquet folder that
is divided by a hash of the key. A batch replaces only the parts that hold one
of its keys, so the folder does not grow with the number of batches. A batch
that is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logflow.session import checkpoint_root
from logflow.sinks import fs
from logflow.streaming.queries import FLUSH_TRIGGER

PARTS = 16


def replace_results(spark: SparkSession, changed: DataFrame, path: str, keys: list[str], parts: int = PARTS) -> None:
    """Put the rows of ``changed``, one per key, in place of those with the same key below ``path``."""
    checkpoint_root(spark)
    # The changed rows are needed twice, but the stream must compute them once.
    rows = changed.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).checkpoint()
    if fs.exists(spark, path):
        touched = [row.part for row in rows.select("part").distinct().collect()]
        old = spark.read.schema(rows.schema).parquet(path).where(F.col("part").isin(touched))
        values = F.struct(*[name for name in changed.columns if name not in keys])
        both = old.withColumn("new", F.lit(False)).unionByName(rows.withColumn("new", F.lit(True)))
        newest = both.groupBy("part", *keys).agg(F.max_by(values, F.col("new")).alias("values"))
        rows = newest.select("part", *keys, "values.*").checkpoint()
    (rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def start_updates(aggregated: DataFrame, path: str, keys: list[str], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest row of each key of an aggregated stream below ``path``."""
    def write(batch: DataFrame, _: int) -> None:
        replace_results(batch.sparkSession, batch, path, keys)

    return (aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or FLUSH_TRIGGER))
            .foreachBatch(write)
            .start())


def read_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest row of every key."""
    columns = StructType.fromDDL(schema)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).select(*columns.fieldNames())
