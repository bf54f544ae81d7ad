"""Connectors to external systems: a Kafka topic as the event source or the
predictions sink, and JDBC tables for the raw events and the feature store.

They return or take ordinary DataFrames, so every job runs unchanged on
Parquet folders (as in tests) or on these systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_event_stream(spark: SparkSession, servers: str, topic: str,
                       max_offsets_per_trigger: int, flush_records: int = 500, flush_delay: str = "30s") -> DataFrame:
    """The snapshot topic as a stream shaped like the broker log table
    (log_partition, log_offset, broker_ts, msg_key, value), from the earliest
    offset; at most ``max_offsets_per_trigger`` records per micro-batch. A batch
    starts once ``flush_records`` records wait, or ``flush_delay`` after the last
    one if fewer do."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest")
           .option("maxOffsetsPerTrigger", max_offsets_per_trigger).option("failOnDataLoss", "true")
           .option("minOffsetsPerTrigger", flush_records).option("maxTriggerDelay", flush_delay).load())
    return raw.select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                      F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"), "value")


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) messages to a topic."""
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str = "id",
                          partitions: int = 10, properties: dict | None = None) -> DataFrame:
    """A JDBC table read in ``partitions`` parallel ranges of ``column``, with
    the range bounds measured from the table (bounds split, they never filter)."""
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Replace a JDBC table with ``df`` in batches of ``batch_size`` rows."""
    (df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))
