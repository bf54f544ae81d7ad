"""Join every row with the nearest earlier or later row of the same key.

A window over all rows of a key would hold a hot key in one task. Time is cut
into blocks instead, and the work is split in two levels:

1. within one key and block, a running ``last`` finds the nearest row;
2. rows with none in their own block take the nearest row of the closest block
   that has any. One row per key and block decides that, so its size per key is
   bounded by the time span and not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import shared_base

BLOCK_SECONDS = 3600


def nearest_in_time(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, tie: str,
                    later: bool = False, strict: bool = False, into: str = "nearest",
                    block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Every row of ``left`` with a struct ``into`` of the nearest ``right`` row.

    The nearest earlier row is the last by (``right_time``, ``tie``) at or before
    ``left_time``; with ``later``, the nearest is the first one at or after it.
    ``strict`` leaves out rows at exactly ``left_time``. Without such a row, key or
    time the struct is NULL. Repeated rows of ``left`` all stay.
    """
    # Both levels read these rows: keep them, so that neither input is computed twice.
    shared_base(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()
    start, end = F.struct(*[F.col(c) for c in left.columns]), F.struct(*[F.col(c) for c in right.columns])
    none_of = {"left": F.lit(None).cast(left.select(start.alias("s")).schema["s"].dataType),
               "right": F.lit(None).cast(right.select(end.alias("s")).schema["s"].dataType)}

    def block(time: str):
        return F.floor(F.unix_seconds(F.col(time)) / F.lit(block_seconds))

    # Rows without a key or time match nothing; a hash spreads them over tasks.
    probes = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(None).cast(right.schema[tie].dataType).alias("_tie"),
                         F.when(F.col(key).isNotNull() & F.col(left_time).isNotNull(), block(left_time)).otherwise(F.xxhash64(*left.columns)).alias("_block"),
                         start.alias("_left"), none_of["right"].alias("_right"))
    targets = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.col(tie).alias("_tie"), block(right_time).alias("_block"),
        none_of["left"].alias("_left"), end.alias("_right"))
    rows = probes.unionByName(targets)

    towards = F.desc if later else F.asc
    is_left = F.col("_left").isNotNull()
    # At one time, the rows that may match come first.
    walk = Window.partitionBy("_key", "_block").orderBy(towards("_time"), (F.desc if strict else F.asc)(is_left), towards("_tie")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    own = rows.withColumn("_own", F.last("_right", ignorenulls=True).over(walk)).filter(is_left)

    closest = (F.min_by if later else F.max_by)("_right", F.when(~is_left, F.struct("_time", "_tie")))
    before = Window.partitionBy("_key").orderBy(towards("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.filter(F.col("_key").isNotNull() & F.col("_time").isNotNull()).groupBy("_key", "_block").agg(closest.alias("_edge"))
               .withColumn("_carried", F.last("_edge", ignorenulls=True).over(before))
               .filter(F.col("_carried").isNotNull()).select("_key", "_block", "_carried"))
    found = F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(), F.coalesce("_own", "_carried"))
    return own.join(carried, ["_key", "_block"], "left").select("_left.*", found.alias(into))
