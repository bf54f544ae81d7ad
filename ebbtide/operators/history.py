"""Customer-history window features that stay balanced under key skew.

One customer can hold a large share of all snapshots. A window partitioned by
customer alone would send all of that customer's rows to one task. Instead the
work is split in two levels:

1. rows are grouped by (customer, whole second) -- NULL-timestamp rows by
   (customer, event-id prefix) -- and the within-group order is resolved there;
   the group keys spread a hot customer over every partition;
2. a per-customer window runs over the group table, whose size per customer is
   bounded by the number of distinct seconds (the time span), not by the number
   of rows; its results are joined back on the group key.

Both the 30-day rolling means (frames over whole seconds, both ends inclusive)
and the previous snapshot's value are exact. No frame is summed anew per row:
time is cut into blocks as long as the frame, so a frame is the end of one block
and the beginning of the next, and both are running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Second-key sentinel for NULL timestamps: sorts first and stays out of every
# real 30-day frame.
NULL_SECOND = -(2**62)


def _rolling_means(groups: DataFrame, key: str, outs: list[str], window_seconds: int) -> DataFrame:
    """Add ``_roll_<out>``: the mean over the key's groups whose second lies in
    [s - window_seconds, s], from the sums ``_s_<out>`` and counts ``_n_<out>``."""
    if not outs:
        return groups
    sums = [f"{part}_{out}" for out in outs for part in ("_s", "_n")]
    length = window_seconds + 1
    blocks = groups.withColumn("_block", F.col("_sec") - F.pmod("_sec", F.lit(length)))
    # Range frames treat groups of one second (NULL times) as peers.
    so_far = Window.partitionBy(key, "_block").orderBy("_sec").rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(key, "_block").orderBy(F.desc("_sec")).rangeBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumns({f"_head{c}": F.sum(c).over(so_far) for c in sums}
                                | {f"_tail{c}": F.sum(c).over(from_here) for c in sums})
    # Each group also goes to the next block, at the last second whose frame
    # holds it. The nearest such row at or after a second has the sum of all
    # groups of the earlier block that its frame reaches.
    tail = F.struct(*[f"_tail{c}" for c in sums])
    moves = F.array(
        F.struct(F.lit(True).alias("earlier"), (F.col("_block") + length).alias("block"), (F.col("_sec") + window_seconds).alias("at"), tail.alias("tail")),
        F.struct(F.lit(False).alias("earlier"), F.col("_block").alias("block"), F.col("_sec").alias("at"), F.lit(None).cast(
            "struct<" + ",".join(f"_tail{c}:{'double' if c.startswith('_s') else 'bigint'}" for c in sums) + ">").alias("tail")))
    placed = blocks.withColumn("_move", F.explode(moves))
    nearest = (Window.partitionBy(key, "_move.block").orderBy(F.desc("_move.at"), F.desc("_move.earlier"))
               .rowsBetween(Window.unboundedPreceding, 0))
    reached = placed.withColumn("_tail", F.last("_move.tail", ignorenulls=True).over(nearest)).filter(~F.col("_move.earlier"))

    def total(column: str):
        head, tail = F.col(f"_head{column}"), F.col(f"_tail._tail{column}")
        return F.coalesce(head + tail, head, tail)

    return reached.withColumns({f"_roll_{out}": F.try_divide(total(f"_s_{out}"), total(f"_n_{out}").cast("double")) for out in outs})


def add_history_features(
    df: DataFrame,
    *,
    key: str = "customer_id",
    ts: str = "event_timestamp",
    row_id: str = "event_id",
    rolling: dict[str, str] | None = None,
    previous: dict[str, str] | None = None,
    window_seconds: int = 30 * 24 * 3600,
) -> DataFrame:
    """Add rolling means and previous-row values per ``key``.

    rolling:  {output: input} -- mean of non-NULL ``input`` over the key's rows
              whose whole-second time lies in [s - window_seconds, s].
    previous: {output: input} -- ``input`` of the key's preceding row ordered by
              (ts NULLS FIRST, row_id); NULL on the first row.
    Rows with NULL ``ts`` average over the key's NULL-time rows only.
    """
    rolling = rolling or {}
    previous = previous or {}
    sec = F.coalesce(F.unix_seconds(F.col(ts)), F.lit(NULL_SECOND))
    # NULL-time rows are ordered by row id; an id prefix splits a hot NULL group
    # while keeping that order across groups.
    sub = F.when(F.col(ts).isNull(), F.substring(F.col(row_id), 1, 2)).otherwise(F.lit(""))
    keyed = df.withColumns({"_sec": sec, "_sub": sub})
    group_keys = [key, "_sec", "_sub"]
    order_in = [F.col(ts).asc_nulls_first(), F.col(row_id).asc_nulls_first()]

    # Within-group order and group totals in one sorted pass over the rows.
    w_in = Window.partitionBy(*group_keys).orderBy(*order_in)
    w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {"_rn_in": F.row_number().over(w_in)}
    for out, col in previous.items():
        cols[f"_prev_in_{out}"] = F.lag(F.col(col), 1).over(w_in)
        cols[f"_last_{out}"] = F.last(F.col(col)).over(w_all)
    for out, col in rolling.items():
        cols[f"_s_{out}"] = F.sum(F.col(col).cast("double")).over(w_all)
        cols[f"_n_{out}"] = F.count(F.col(col)).over(w_all)
    keyed = keyed.withColumns(cols)

    # Group level: one row per group, windowed per key. Its size per key is
    # bounded by the key's distinct seconds.
    groups = keyed.filter(F.col("_rn_in") == 1).select(
        *group_keys,
        *[f"_last_{o}" for o in previous],
        *[f"_s_{o}" for o in rolling], *[f"_n_{o}" for o in rolling],
    )
    w_grp = Window.partitionBy(key).orderBy("_sec", "_sub")
    groups = groups.withColumns({f"_prev_grp_{out}": F.lag(F.col(f"_last_{out}"), 1).over(w_grp) for out in previous})
    groups = _rolling_means(groups, key, list(rolling), window_seconds).select(
        *group_keys, *[f"_prev_grp_{out}" for out in previous], *[f"_roll_{out}" for out in rolling])
    keyed = keyed.drop(*[c for c in keyed.columns if c.startswith(("_last_", "_s_", "_n_"))])

    out_df = keyed.join(groups, group_keys, "left")
    new_cols = {}
    for out in previous:
        new_cols[out] = F.when(F.col("_rn_in") == 1, F.col(f"_prev_grp_{out}")).otherwise(F.col(f"_prev_in_{out}"))
    for out in rolling:
        new_cols[out] = F.col(f"_roll_{out}")
    out_df = out_df.withColumns(new_cols)
    drop = [c for c in out_df.columns if c.startswith("_")]
    return out_df.drop(*drop).select(*df.columns, *previous.keys(), *rolling.keys())
