"""Streaming readers: the log topic and landed tables as unbounded inputs.

A topic is either a Kafka topic (``fmt="kafka"``) or a message folder that
producers fill with Parquet files, each file moved in atomically. Spark's file
source records consumed files in the query checkpoint, so a restarted query
reads only files it has not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.schema import MESSAGES, TABLE_SCHEMAS
from logflow.session import configure_session


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    ``glob`` narrows the folder to matching file names (a landing folder may
    hold several tables side by side).
    """
    configure_session(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Stream messages (msg_id, publish_time, sender, value) from a topic.

    For ``fmt="kafka"`` the Kafka connector must be on the classpath; the
    record offset-derived id, timestamp and key map onto the message schema.
    """
    configure_session(spark)
    if fmt == "kafka":
        if not kafka_servers:
            raise ValueError("kafka_servers is required for a Kafka topic")
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribe", topic)
               .load())
        # Partition and offset identify a record uniquely; pack them into one id.
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("timestamp").alias("publish_time"),
            F.col("key").cast("string").alias("sender"),
            F.col("value").cast("string").alias("value"),
        )
    return read_table_stream(spark, topic, "messages", glob=glob,
                             max_files_per_trigger=max_files_per_trigger).select(
        *[f.name for f in MESSAGES.fields])
