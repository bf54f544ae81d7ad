"""Structured Streaming ingestion and deduplication of the snapshot log.

Each micro-batch is decoded and appended through the idempotent batch append,
so a batch replayed after a failure (progress is committed only after the
write) adds nothing: exactly-once results over an at-least-once log.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.sources import broker
from ebbtide.sources.tables import read_table, table_path

# Deduplication state of unbounded key sets lives in RocksDB on executor disk,
# not on the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet exports as a stream (a Kafka source has the
    same shape once its key and value are selected)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder as a stream, whether it is stored as
    one file or as a folder of part files."""
    folder, file = os.path.split(table_path(base_dir, name))
    # A plain path must be a folder; a path pattern may match either.
    return file_stream(spark, os.path.join(folder, f"{{{file}}}"), read_table(spark, base_dir, name).schema)


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, quarantine_path: str,
                 stored_ids: DataFrame | None = None, trigger: dict | None = None):
    """Append every new valid event to the raw table, once.

    ``stored_ids`` are event ids held elsewhere (an existing table the job
    must not duplicate); the target table's own events are re-read every batch.
    ``broker.appended_events`` reads the table.
    The default trigger processes what is available and stops; a service
    passes e.g. {"processingTime": "1 second"}, lets the source decide how many
    records make a batch, and ends with ``stop_ingest``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = broker.decode_messages(broker.distinct_records(batch))
        broker.append_batch(decoded, stored_ids, table_path, quarantine_path)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stop_ingest(query: StreamingQuery, restart: Callable[[dict], StreamingQuery]) -> None:
    """Shut a running ingest down without leaving records behind: the query is
    stopped, and ``restart`` (given a trigger) starts it once more from the same
    checkpoint to append everything that has arrived."""
    query.stop()
    restart({"availableNow": True}).awaitTermination()


def start_dedup(stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running first delivery and delivery count per event id.

    Exported copies of one log record are dropped with state keyed by
    (partition, offset); the per-id aggregate keeps the earliest record. The
    query writes no table: its state under ``checkpoint`` has one entry per id
    whatever the number of batches, and ``dedup_result`` reads it.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    decoded = broker.decode_messages(stream.dropDuplicates(["log_partition", "log_offset"]))
    ok = decoded.filter(F.col("reject_reason").isNull())
    first = ok.groupBy("event_id").agg(F.min(F.struct(*broker.DELIVERY_ORDER)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    writer = first.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def dedup_result(spark: SparkSession, checkpoint: str) -> DataFrame:
    """First delivery and delivery count per event id, as of the last batch that
    ``start_dedup`` completed; a batch cut short or repeated does not show."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    aggregate = operators.filter("operatorName = 'stateStoreSave'").select("operatorId").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", aggregate).load(checkpoint)
    # The state holds the aggregates in the order in which the query names them.
    first, deliveries = (F.col("value").getField(name) for name in state.schema["value"].dataType.names)
    return state.select("key.event_id", *[first.getField(c).alias(c) for c in ("log_partition", "log_offset", "broker_ts")], deliveries.alias("deliveries"))
