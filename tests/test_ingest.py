"""Decoding, idempotent appends, conflict audit and streaming ingestion,
checked against plain-Python reference rules and batch equivalents."""

from __future__ import annotations

import json
import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbtide import jobs
from ebbtide.sources import broker
from ebbtide.sources.tables import read_table
from ebbtide.streaming import ingest as streaming

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def _reject(value: bytes):
    """Reference decoding rule, one record at a time."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None

    def bad_constant(_):
        raise ValueError("not JSON")

    try:
        obj = json.loads(text, parse_constant=bad_constant)
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    eid = obj.get("event_id")
    if not isinstance(eid, str) or not UUID.match(eid):
        return "missing_event_id", None
    cid = obj.get("customer_id")
    if not isinstance(cid, str) or not cid.strip():
        return "missing_customer_id", None
    return None, obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_reference_rule(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r["log_partition"], r["log_offset"]): r for r in jobs.decode_events(spark, data).collect()}
    table = pq.read_table(os.path.join(data, "event_messages.parquet")).to_pylist()
    want = {}
    for rec in table:
        want[(rec["log_partition"], rec["log_offset"])] = _reject(rec["value"])
    assert got.keys() == want.keys()
    for key, (reason, obj) in want.items():
        row = got[key]
        assert row["reject_reason"] == reason, (key, row, reason)
        if reason is None:
            assert row["event_id"] == obj["event_id"].lower()
            assert row["customer_id"] == obj["customer_id"]
            et = obj.get("event_type")
            assert row["event_type"] == (et if isinstance(et, str) else None)


def test_batch_append_is_idempotent(spark, sf_dir, scratch):
    table, quarantine = os.path.join(scratch, "raw"), os.path.join(scratch, "q")
    first = jobs.append_messages(spark, sf_dir, table, quarantine).count()
    second = jobs.append_messages(spark, sf_dir, table, quarantine).count()
    assert first == second > 0
    full = jobs.ingest_batch_append(spark, sf_dir)
    assert full.count() == full.select("event_id").distinct().count()
    raw = read_table(spark, sf_dir, "raw_events").count()
    assert full.count() == raw + first
    rejected = spark.read.parquet(quarantine)
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    assert rejected.count() == rejected.select("log_partition", "log_offset").distinct().count() > 0


def test_earlier_delivery_in_a_later_batch_wins(spark, scratch):
    # Made-up log records: three deliveries of one event, in three batches.
    eid = "6f1d0c4e-1111-4222-8333-944455556666"
    table, quarantine = os.path.join(scratch, "raw"), os.path.join(scratch, "q")
    for plan, second in (("Basic", 5), ("Premium", 1), ("Standard", 9), ("Premium", 1)):
        value = json.dumps({"event_id": eid, "customer_id": "C_1", "plan": plan}).encode()
        batch = spark.createDataFrame([(0, second, value), (1, second, b"[]")], "log_partition int, log_offset long, value binary")
        batch = batch.withColumn("broker_ts", F.timestamp_seconds("log_offset"))
        broker.append_batch(broker.decode_events(batch), None, table, quarantine)
    stored = broker.appended_events(spark.read.parquet(table)).collect()
    assert len(stored) == 1 and "Premium" in stored[0]["payload"]
    assert spark.read.parquet(table).count() == 2
    assert spark.read.parquet(quarantine).count() == 3


def test_dedup_state_outlives_restarts(spark, small_dir, scratch):
    log, src, checkpoint = read_table(spark, small_dir, "event_messages"), os.path.join(scratch, "log"), os.path.join(scratch, "checkpoint")
    # Later records come first, and the last part repeats records of the first.
    parts = [log.filter("log_offset % 2 = 1"), log.filter("log_offset % 2 = 0"), log.filter("log_offset % 4 = 1")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(src)
        streaming.start_dedup(streaming.file_stream(spark, src, log.schema), checkpoint).awaitTermination()
    decoded = broker.decode_events(log).filter("reject_reason is null")
    want = broker.first_deliveries(decoded).join(decoded.groupBy("event_id").agg(F.count("*").alias("deliveries")), "event_id")
    cols = ["event_id", "log_partition", "log_offset", "broker_ts", "deliveries"]
    got = streaming.dedup_result(spark, checkpoint).select(*cols)
    assert sorted(got.collect()) == sorted(want.select(*cols).collect())


def test_first_delivery_wins(spark):
    # Made-up log records: one id delivered twice with different content.
    eid = "6f1d0c4e-1111-4222-8333-944455556666"
    rows = [
        (0, 5, "2026-12-26 00:00:00", b'{"event_id": "%s", "customer_id": "C_1", "plan": "Basic"}' % eid.upper().encode()),
        (1, 2, "2026-12-25 00:00:00", b'{"event_id": "%s", "customer_id": "C_1", "plan": "Premium"}' % eid.encode()),
        (1, 2, "2026-12-25 00:00:00", b'{"event_id": "%s", "customer_id": "C_1", "plan": "Premium"}' % eid.encode()),
        (1, 3, "2026-12-25 00:00:01", b'{"event_id": "x", "customer_id": "C_1"}'),
        (1, 4, "2026-12-25 00:00:02", b'{"a": 1} trailing'),
        (1, 5, "2026-12-25 00:00:03", b'\xff\xfe'),
        (1, 6, "2026-12-25 00:00:04", b'[1, 2]'),
    ]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, broker_ts string, value binary") \
        .withColumn("broker_ts", F.col("broker_ts").cast("timestamp"))
    decoded = broker.decode_events(df)
    reasons = {r["log_offset"]: r["reject_reason"] for r in decoded.collect() if r["log_partition"] == 1}
    assert reasons == {2: None, 3: "missing_event_id", 4: "invalid_json", 5: "invalid_utf8", 6: "not_object"}
    new = broker.new_raw_rows(decoded, spark.createDataFrame([], "event_id string")).collect()
    assert len(new) == 1 and '"Premium"' in new[0]["payload"] and new[0]["event_id"] == eid
    conflicts = broker.conflicting_event_ids(spark.createDataFrame([], "event_id string, payload string"), decoded)
    assert [(r["event_id"], r["deliveries"], r["variants"]) for r in conflicts.collect()] == [(eid, 2, 2)]


def test_numbers_are_compared_by_value(spark):
    note = "x" * 20_000 + ' 5.0 \\" 7.0'
    texts = {"same": ['{"n": 1e2, "t": "%s"}' % note, '{"t": "%s", "n": 100}' % note, '{"n": 100.00, "t": "%s"}' % note],
             "other": ['{"n": 100, "t": "5.0"}', '{"n": 100, "t": "5"}']}
    raw = spark.createDataFrame([(i, t) for i, found in texts.items() for t in found], "event_id string, payload string")
    decoded = spark.createDataFrame([], "event_id string, payload string, reject_reason string")
    assert [r["event_id"] for r in broker.conflicting_event_ids(raw, decoded).collect()] == ["other"]


def test_stream_ingest_survives_restarts(spark, sf_dir, scratch):
    # Split the log into several files and stop after every micro-batch.
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    log = read_table(spark, sf_dir, "event_messages")
    schema = log.schema
    log.repartition(4, "log_partition").write.mode("overwrite").parquet(os.path.join(scratch, "parts"))
    parts = sorted(p for p in os.listdir(os.path.join(scratch, "parts")) if p.endswith(".parquet"))
    table, ckpt, quarantine = (os.path.join(scratch, n) for n in ("raw", "ckpt", "q"))
    stored = read_table(spark, sf_dir, "raw_events").select("event_id")
    for p in parts:
        os.link(os.path.join(scratch, "parts", p), os.path.join(src, p))
        stream = streaming.file_stream(spark, src, schema, max_files_per_trigger=1)
        streaming.start_ingest(stream, table, ckpt, quarantine, stored).awaitTermination()
    got = broker.appended_events(spark.read.parquet(table))
    want = broker.new_raw_rows(broker.decode_events(log), stored)
    assert got.count() == got.select("event_id").distinct().count()
    assert sorted(r[0] for r in got.select("event_id").collect()) == sorted(r[0] for r in want.select("event_id").collect())
    diff = got.select(*broker.RAW_COLUMNS).exceptAll(want.select(*broker.RAW_COLUMNS)).count()
    assert diff == 0


def test_stream_dedup_equals_batch_rule(spark, sf_dir):
    got = jobs.stream_dedup(spark, sf_dir)
    decoded = broker.decode_events(read_table(spark, sf_dir, "event_messages"))
    first = broker.first_deliveries(decoded).select("event_id", "log_partition", "log_offset", "broker_ts")
    counts = decoded.filter(F.col("reject_reason").isNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("deliveries"))
    want = first.join(counts, "event_id")
    cols = ["event_id", "log_partition", "log_offset", "broker_ts", "deliveries"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_shutdown_appends_what_has_arrived(spark, small_dir, scratch):
    log, src = read_table(spark, small_dir, "event_messages"), os.path.join(scratch, "log")
    halves = log.withColumn("half", F.col("log_offset") % 2)
    halves.filter("half = 0").drop("half").write.parquet(src)
    table, checkpoint, quarantine = (os.path.join(scratch, n) for n in ("raw", "ckpt", "q"))

    def start(trigger):
        return streaming.start_ingest(streaming.file_stream(spark, src, log.schema), table, checkpoint, quarantine, trigger=trigger)

    query = start({"processingTime": "1 hour"})  # the next batch would come in an hour
    deadline = time.monotonic() + 60
    while not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.2)
    assert query.lastProgress["numInputRows"] > 0
    halves.filter("half = 1").drop("half").write.mode("append").parquet(src)
    streaming.stop_ingest(query, start)
    want = broker.decode_events(log).filter("reject_reason is null").select("event_id").distinct()
    got = broker.appended_events(spark.read.parquet(table)).select("event_id")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("event_messages", "raw_events", "scoring_requests", "prediction_log", "model_trees", "model_registry"):
        table = read_table(spark, small_dir, name)
        (table if name.startswith("model") else table.repartition(3)).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.stream_ingest, jobs.stream_dedup, jobs.stream_score, jobs.stream_monitor):
        got, want = job(spark, scratch), job(spark, small_dir)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0, job.__name__
