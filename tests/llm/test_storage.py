"""Intermediate tables: what is written stays, what was shuffled for it goes."""

from __future__ import annotations

import time

import pyarrow as pa

from ebbtide.llm.storage import BATCH_BYTES, SHUFFLE_CLEANUP, stored


def test_shuffled_rows_are_dropped_once_a_table_is_stored(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {f.getName() for f in map(blocks.getAllFiles().apply, range(blocks.getAllFiles().size())) if f.getName().startswith("shuffle_")}

    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = stored(spark.range(5000).selectExpr("id % 1000 as key").groupBy("key").count(), "counts")
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert table.count() == 1000 and table.filter("count = 5").count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_a_table_can_be_packed_more_tightly_than_the_session_does(spark):
    table = stored(spark.range(10), "numbers", codec="zstd")
    assert table.count() == 10 and all(name.endswith(".zstd.parquet") for name in table.inputFiles())


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["texts", "size"])

    setting = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat(cast(id % 10 as string), 1000000) as text")
    found = stored(texts.mapInArrow(sizes, "texts long, size long"), "sizes").collect()
    assert sum(r.texts for r in found) == 40 and max(r.size for r in found) < 8_000_000
    assert spark.conf.get(BATCH_BYTES) == setting
