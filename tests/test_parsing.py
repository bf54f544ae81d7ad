"""Odd numbers, texts and times in payloads, requests and messages. All values
are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from ebbtide.plans import features, scoring
from ebbtide.sources import broker

EVENT_ID = "00000000-0000-4000-8000-00000000000a"


@pytest.mark.parametrize("value, number, whole", [
    ("10000000.0", 1e7, 10_000_000), ("0.0005", 0.0005, 0), ('"7\\n"', None, None), ('"1.0E7"', None, None), ('"12.5"', 12.5, 12), ("-3.9", -3.9, -3),
    ("1e3", 1000.0, 1000), ("true", None, None)])
def test_payload_numbers(spark, value, number, whole):
    raw = spark.createDataFrame([(f'{{"total_charges": {value}, "tenure_months": {value}}}',)], "payload string").select(
        *[F.lit(None).cast("string").alias(c) for c in features.ENVELOPE], "payload")
    row = features.flatten_payload(raw).first()
    assert (row.total_charges, row.tenure_months) == (number, whole)


def _errors(spark, body):
    rows = spark.createDataFrame([("r", None, body)], "request_id string, received_at timestamp, body string")
    return scoring.validate_requests(rows).first()["errors"]


def test_request_numbers_and_bodies(spark):
    good = {"customer_id": "C_1", "tenure_months": 12, "monthly_charges": 50, "total_charges": 600, "plan_encoded": 1,
            "contract_encoded": 0, "payment_encoded": 1}
    assert _errors(spark, json.dumps(good)) == []
    assert _errors(spark, json.dumps(good | {"total_charges": 12345678.5})) == []
    assert _errors(spark, json.dumps(good)[:-1] + ', "email_open_rate": 0.0005}') == []
    assert _errors(spark, json.dumps(good | {"monthly_charges": 10 ** 24})) == ["monthly_charges"]
    assert _errors(spark, json.dumps(good | {"tenure_months": "12\n"})) == ["tenure_months"]
    assert _errors(spark, json.dumps(good) + " x") == ["body"]


def test_message_bodies(spark):
    body = f'{{"event_id": "{EVENT_ID}", "customer_id": "C_1", "timestamp": "%s"}}'
    values = [body % "2026-12-25T10:00:00", body % "12:30", body % "x" + "],[{}", body % "x" + ",1],[", (body % "x").replace('0a"', '0a\\n"'),
              (body % "x")[:-1] + ', "customer_id": "C_2"}']
    rows = spark.createDataFrame([(n, bytearray(v.encode())) for n, v in enumerate(values)], "log_offset int, value binary")
    got = {r.log_offset: r for r in broker.decode_messages(rows).collect()}
    assert [got[n].reject_reason for n in range(6)] == [None, None, "invalid_json", "invalid_json", "missing_event_id", None]
    assert got[0].event_time is not None and got[1].event_time is None
    assert got[5].customer_id == "C_2"
