"""Streaming scoring and the running serving monitor.

Scoring is stateless: each micro-batch goes through the same plan as a batch
request table. Predictions and that batch's counters are written into folders
named by the batch number (overwrites, so a replayed batch replaces itself
rather than adding rows); running counters are the sum over batch folders.
The serving-log monitor is one global streaming aggregate kept in the
checkpointed state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import preset
from ebbtide.operators import monitor
from ebbtide.plans.scoring import prediction_messages


def _availability(trigger):
    return trigger or {"availableNow": True}


def start_prediction_sink(predictions: DataFrame, sink_path: str, counters_path: str, checkpoint: str,
                          trigger: dict | None = None, bounds: list[float] = preset.SCORE_BUCKETS):
    """Write each micro-batch of predictions under ``sink_path/batch=<id>``,
    the same rows as (customer key, JSON value) messages beside it, and the
    batch's counters and histogram under ``counters_path/batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(os.path.join(sink_path, f"batch={batch_id}"))
        prediction_messages(batch).write.mode("overwrite").parquet(
            os.path.join(f"{sink_path}_messages", f"batch={batch_id}"))
        running_monitor(served_view(batch), bounds).write.mode("overwrite").parquet(
            os.path.join(counters_path, f"batch={batch_id}"))
        batch.unpersist()

    return (predictions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**_availability(trigger)).start())


def running_counters(spark, counters_path: str, bounds: list[float] = preset.SCORE_BUCKETS) -> DataFrame:
    """Counters and histogram over every written batch, one row per bound."""
    per_batch = spark.read.parquet(counters_path)
    names = [c for c in per_batch.columns if c != "batch"]
    return monitor_rows(per_batch.agg(*[F.sum(c).cast("long").alias(c) for c in names]), bounds)


def running_monitor(log: DataFrame, bounds: list[float] = preset.SCORE_BUCKETS,
                    high_risk: float = preset.HIGH_RISK_PROBABILITY) -> DataFrame:
    """One global aggregate: histogram counts per bound and the counters."""
    ok = (F.col("status") == "success") & F.col("churn_probability").isNotNull()
    p = F.col("churn_probability")
    cols = [F.count_if(ok & (p <= F.lit(float(b)))).alias(f"b{i}") for i, b in enumerate(bounds)]
    cols.append(F.count_if(ok).alias(f"b{len(bounds)}"))
    return log.agg(*cols, *monitor.counter_columns(high_risk))


def monitor_rows(agg: DataFrame, bounds: list[float] = preset.SCORE_BUCKETS) -> DataFrame:
    labels = [str(float(b)) for b in bounds] + ["+Inf"]
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(lab).alias("le"), F.col(f"b{i}").cast("long").alias("count"))
                            for i, lab in enumerate(labels)])).alias("_h"),
        "success_requests", "error_requests", "high_risk",
    ).select("_h.le", "_h.count", "success_requests", "error_requests", "high_risk")


def start_monitor(log: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                  bounds: list[float] = preset.SCORE_BUCKETS):
    """Keep the complete running counters in ``sink_path`` after every batch."""
    agg = running_monitor(log, bounds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        monitor_rows(batch, bounds).write.mode("overwrite").parquet(sink_path)

    return (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**_availability(trigger)).start())


def served_view(predictions: DataFrame) -> DataFrame:
    """Predictions as serving-log rows, for the running counters."""
    return predictions.select(
        F.when(F.col("error").isNull(), F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "churn_probability")
