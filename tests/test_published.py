"""Published tables: versions, partial replacement, and writes that fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.sources.published import Workspace


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_readers_see_the_last_complete_version(spark, scratch):
    space = Workspace(spark, scratch)
    assert space.table("t") is None
    space.publish("t", spark.range(3))
    before = space.table("t")
    with pytest.raises(Exception, match="made for the test"):
        space.publish("t", spark.range(9).select(F.when(F.col("id") > 5, F.raise_error(F.lit("made for the test"))).otherwise(F.col("id")).alias("id")))
    assert _ids(space.table("t")) == [0, 1, 2]
    space.publish("t", spark.range(5, 7))
    assert _ids(space.table("t")) == [5, 6] and _ids(before) == [0, 1, 2]


def test_partitions_are_replaced_alone(spark, scratch):
    space = Workspace(spark, scratch)
    rows = spark.range(12).withColumn("part", (F.col("id") % 4).cast("int"))
    space.publish("t", rows, "part")
    space.publish("t", rows.filter("part = 1").withColumn("id", F.col("id") + 100), "part", [1, 3])
    assert _ids(space.table("t", "part")) == [0, 2, 4, 6, 8, 10, 101, 105, 109]
    space.publish("t", rows.filter("id = 3"), "part", [3])
    assert _ids(space.table("t", "part")) == [0, 2, 3, 4, 6, 8, 10, 101, 105, 109]


def test_finished_stages_are_not_run_again(spark, scratch):
    runs = []

    def build(name, fails=False):
        def run():
            runs.append(name)
            if fails:
                raise RuntimeError("stopped midway for the test")
            return spark.range(2)
        return run

    space = Workspace(spark, scratch)
    space.once("a", build("a"))
    with pytest.raises(RuntimeError):
        space.once("b", build("b", fails=True))
    again = Workspace(spark, scratch)
    again.once("a", build("a"))
    assert _ids(again.once("b", build("b"))) == [0, 1] and runs == ["a", "b", "b"]
