"""Exact ordered prefix sums within groups, without a single-task window.

A window ordered over a whole group runs in one task, and one group may hold a
large share of the rows. Here the order key is first mapped to a coarse,
order-preserving bucket; bucket totals (at most a few hundred thousand per
group, whatever the data size) get their offsets from a small window; the fine
prefix is then a window within (group, bucket), which spreads a hot group over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_bucket(x: Column, bits: int = 8) -> Column:
    """An integer that never decreases as ``x`` grows (x any finite double).

    Each binary octave [2^e, 2^(e+1)) is split into 2^bits equal buckets:
    k = 2^bits * (e + x / 2^e - 1), which is continuous at octave edges, so a
    rounding error in log2 cannot break the order.
    """
    scale = float(2**bits)
    ax = F.abs(x.cast("double"))
    e = F.floor(F.log2(ax))
    mag = F.floor(F.lit(scale) * (e + F.lit(1100.0) + ax / F.pow(F.lit(2.0), e) - F.lit(1.0))).cast("long") + 1
    return (F.when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0).cast("long")))


def exclusive_prefix(df: DataFrame, keys: list[str], order_col: str, values: list[str],
                     bits: int = 12) -> DataFrame:
    """Add ``<v>_below`` = sum of ``v`` over rows of the same group with a
    smaller ``order_col``. ``order_col`` must be unique within a group (use it
    after aggregating per distinct value)."""
    b = "_obucket"
    with_b = df.withColumn(b, ordered_bucket(F.col(order_col), bits))
    totals = with_b.groupBy(*keys, b).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_off = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}")
                                        for v in values])
    left, right = with_b.alias("_l"), offsets.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys] + [F.col(f"_l.{b}") == F.col(f"_r.{b}")]
    joined = left.join(right, cond, "left").select("_l.*", *[F.col(f"_r._o_{v}") for v in values])
    w_in = Window.partitionBy(*keys, b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w_in), F.lit(0))).alias(f"{v}_below") for v in values],
    )
