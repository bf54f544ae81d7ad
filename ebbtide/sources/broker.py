"""Broker messages -> event envelopes, and idempotent appends to the raw table.

A message is accepted when its bytes are valid UTF-8 holding exactly one JSON
object with a UUID ``event_id`` and a non-blank string ``customer_id``; any
other record is rejected with the first failing reason. Appends are
idempotent: replaying a batch -- or a whole log -- adds nothing. The earliest
delivery of an event wins even if it arrives in a later batch: appended rows keep
their place in the log, and ``appended_events`` reads the earliest one per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.parse import UUID_PATTERN, is_single_json_value, string_field
from ebbtide.sources.tables import computed_once, read_if_exists

RAW_COLUMNS = ["event_id", "customer_id", "event_type", "event_timestamp", "payload"]
DELIVERY_ORDER = ["broker_ts", "log_partition", "log_offset"]


def _blank_trimmed(text):
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add envelope columns and ``reject_reason`` to every log record.

    Columns added: event_id (lower case), customer_id, event_type, event_time,
    payload (the decoded text) and reject_reason (NULL when accepted). Envelope
    columns are NULL on rejected records.
    """
    raw = F.col(value)
    utf8 = F.is_valid_utf8(raw)
    text = F.when(utf8, raw.cast("string"))
    staged = messages.withColumn("_text", text).withColumn("_v", F.try_parse_json(F.col("_text")))
    v = F.col("_v")
    single = is_single_json_value(F.col("_text"), v)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    event_id = string_field(v, "event_id")
    customer_id = string_field(v, "customer_id")
    good_id = F.coalesce(event_id.rlike(UUID_PATTERN), F.lit(False))
    good_customer = F.coalesce(F.length(_blank_trimmed(customer_id)) > 0, F.lit(False))
    reason = (
        F.when(~utf8, F.lit("invalid_utf8"))
        .when(~single, F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~good_id, F.lit("missing_event_id"))
        .when(~good_customer, F.lit("missing_customer_id"))
    )
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    ts_text = string_field(v, "timestamp")
    return computed_once(staged.select(
        *messages.columns,
        F.when(ok, F.lower(event_id)).alias("event_id"),
        F.when(ok, customer_id).alias("customer_id"),
        F.when(ok, string_field(v, "event_type")).alias("event_type"),
        # A time without a date would be read as a time of today.
        F.when(ok & ts_text.rlike(r"^\s*[0-9]{4}-"), ts_text.try_cast("timestamp")).alias("event_time"),
        F.when(ok, F.col("_text")).alias("payload"),
        "reject_reason",
    ))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (log_partition, log_offset): exported copies are identical."""
    return messages.dropDuplicates(["log_partition", "log_offset"])


def decode_events(messages: DataFrame) -> DataFrame:
    return decode_messages(distinct_records(messages))


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """Accepted records, one per event id: the earliest by broker time, then
    partition, then offset."""
    ok = decoded.filter(F.col("reject_reason").isNull())
    w = Window.partitionBy("event_id").orderBy(*DELIVERY_ORDER)
    return ok.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def as_raw_rows(first: DataFrame, *more: str) -> DataFrame:
    return first.select("event_id", "customer_id", "event_type",
                        F.col("event_time").alias("event_timestamp"), "payload", *more)


def new_raw_rows(decoded: DataFrame, stored_ids: DataFrame, *more: str) -> DataFrame:
    """Raw rows for event ids not yet stored (ids compared in lower case), with
    the columns ``more`` of the log."""
    known = stored_ids.select(F.lower(F.col("event_id")).alias("event_id"))
    return as_raw_rows(first_deliveries(decoded), *more).join(known, "event_id", "left_anti")


def appended_events(table: DataFrame) -> DataFrame:
    """The events in a table that ``append_batch`` wrote: the earliest delivery
    of each id."""
    w = Window.partitionBy("event_id").orderBy(*DELIVERY_ORDER)
    return table.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", *DELIVERY_ORDER)


def append_batch(decoded: DataFrame, stored_ids: DataFrame | None, table_path: str,
                 quarantine_path: str | None = None) -> None:
    """Append the batch's new events to the Parquet table at ``table_path``
    (created when absent) with ``ingested_at`` set at write time, and the
    rejected records to ``quarantine_path``. Read the table with
    ``appended_events``.

    ``stored_ids`` are events held elsewhere, which no delivery replaces. An
    event of the table itself gets another row only from an earlier delivery.
    The table must have a single writer: Parquet appends are not transactional.
    """
    spark = decoded.sparkSession
    if stored_ids is None:
        stored_ids = spark.createDataFrame([], "event_id string")
    rows = new_raw_rows(decoded, stored_ids, *DELIVERY_ORDER)
    place = F.struct(*DELIVERY_ORDER)
    written = read_if_exists(spark, table_path)
    if written is not None:
        seen = written.groupBy("event_id").agg(F.min(place).alias("_seen"))
        rows = rows.join(seen, "event_id", "left").filter(F.col("_seen").isNull() | (place < F.col("_seen"))).drop("_seen")
    rows.withColumn("ingested_at", F.current_timestamp()).write.mode("append").parquet(table_path)
    if quarantine_path is not None:
        rejects = decoded.filter(F.col("reject_reason").isNotNull()).select(
            "log_partition", "log_offset", "broker_ts", "reject_reason",
            F.base64(F.col("value")).alias("value_base64"))
        held = read_if_exists(spark, quarantine_path)
        if held is not None:
            record = ["log_partition", "log_offset"]
            rejects = rejects.join(held.select(*record), record, "left_anti")
        rejects.write.mode("append").parquet(quarantine_path)


# A JSON string, or a whole number with a needless ".0": numbers written with an
# exponent (1e2) come out of the parser that way, all others without it.
_WHOLE_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)\.0(?![\dE])'


def conflicting_event_ids(raw: DataFrame, decoded: DataFrame) -> DataFrame:
    """Event ids delivered at least twice with differing content.

    Content is compared as normalised JSON: keys sorted, numbers by value,
    strings exact, nested values alike.
    """
    # Compare a digest of the normalised text: the shuffle carries 32 bytes
    # per delivery instead of whole payloads.
    plain = F.regexp_replace(F.to_json(F.try_parse_json(F.col("_text"))), _WHOLE_NUMBER, "$1$2")
    canon = F.sha2(F.coalesce(plain, F.col("_text")), 256)
    from_raw = raw.select(F.lower(F.col("event_id")).alias("event_id"), F.col("payload").alias("_text"),
                          F.lit(True).alias("_raw"))
    from_log = decoded.filter(F.col("reject_reason").isNull()).select(
        "event_id", F.col("payload").alias("_text"), F.lit(False).alias("_raw"))
    both = from_raw.unionByName(from_log).withColumn("_canon", canon)
    stats = both.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_canon").alias("variants"),
        F.max("_raw").alias("in_raw"),
    )
    return stats.filter((F.col("deliveries") >= 2) & (F.col("variants") >= 2))
