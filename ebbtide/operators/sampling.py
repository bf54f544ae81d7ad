"""Model input rows, seeded hashing, exact stratified splits, folds, samples
and standardisation.

Seeded choices use h(id) = the first 8 hex digits of md5('<seed>:' || id) as
an integer, so results are the same on any cluster layout and any engine.
Ranks within a class are exact without a single-task window: rows are
bucketed by the top bits of h (uniform, hence balanced), bucket counts give
offsets, and the fine rank is taken within (class, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import preset


def seeded_hash(col: str | Column, seed: int = preset.SEED) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def feature_vector(names: list[str] = preset.FEATURES) -> Column:
    """The named columns as doubles in order, NULL and NaN as 0.0."""
    def clean(name):
        c = F.col(name).cast("double")
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)

    return F.array(*[clean(n) for n in names])


def feature_matrix(features: DataFrame, names: list[str] = preset.FEATURES, label: str = preset.LABEL,
                   id_col: str = "event_id") -> DataFrame:
    """features = the feature vector; label = the label as a double."""
    return features.select(id_col, feature_vector(names).alias("features"), F.col(label).cast("double").alias("label"))


def class_ranks(df: DataFrame, class_col: str = "label", id_col: str = "event_id", seed: int = preset.SEED,
                bucket_bits: int = 16) -> DataFrame:
    """Add _rank (0-based position by (h, id) within the class) and _n (class size)."""
    h = seeded_hash(id_col, seed)
    keyed = df.withColumns({"_h": h, "_hb": F.shiftright(h, 32 - bucket_bits)})
    counts = keyed.groupBy(class_col, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(class_col).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(class_col)
    offsets = counts.select(class_col, "_hb", F.coalesce(F.sum("_c").over(w_off), F.lit(0)).alias("_off"),
                            F.sum("_c").over(w_all).alias("_n"))
    w_in = Window.partitionBy(class_col, "_hb").orderBy("_h", id_col)
    joined = keyed.join(offsets, [class_col, "_hb"])
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(w_in) - 1).drop("_hb", "_off")


def stratified_split(df: DataFrame, class_col: str = "label", id_col: str = "event_id", seed: int = preset.SEED,
                     test: float = preset.TEST_FRACTION, validation: float = preset.VALIDATION_FRACTION) -> DataFrame:
    """Add split: per class, the first ceil(test*n) rows by (h, id) are 'test',
    the next ceil(validation*(n - that)) 'validation', the rest 'train'."""
    ranked = class_ranks(df, class_col, id_col, seed)
    n_test = F.ceil(F.col("_n") * F.lit(test))
    n_val = F.ceil((F.col("_n") - n_test) * F.lit(validation))
    split = (F.when(F.col("_rank") < n_test, F.lit("test"))
             .when(F.col("_rank") < n_test + n_val, F.lit("validation")).otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("_h", "_rank", "_n")


def stratified_folds(df: DataFrame, k: int = preset.FOLDS, class_col: str = "label", id_col: str = "event_id",
                     seed: int = preset.SEED) -> DataFrame:
    """Add fold = (rank by (h, id) within the class) mod k."""
    ranked = class_ranks(df, class_col, id_col, seed)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank", "_n")


def sample_rows(df: DataFrame, n: int = preset.SAMPLE_ROWS, id_col: str = "event_id",
                seed: int = preset.SEED) -> DataFrame:
    """The min(n, rows) rows with the smallest (h, id): a distributed top-n."""
    return (df.withColumn("_h", seeded_hash(id_col, seed)).orderBy("_h", id_col).limit(n).drop("_h"))


def split_profile(split_df: DataFrame, label: str = "label") -> DataFrame:
    """Rows, positives and churn rate per split and for 'all', one aggregate."""
    lab = F.col(label) == 1
    per = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(lab).alias("positives"))
    total = per.agg(F.lit("all").alias("split"), F.sum("rows").cast("long").alias("rows"),
                    F.sum("positives").cast("long").alias("positives"))
    out = per.unionByName(total)
    return out.withColumn("churn_rate", F.when(F.col("rows") > 0, F.col("positives") / F.col("rows").cast("double")))


def column_moments(df: DataFrame, width: int, col: str = "features") -> tuple[list[float], list[float]]:
    """Per-position mean and population std (a constant position gets std 1).

    One aggregate of 2 * width numbers; only those numbers reach the driver.
    """
    c = F.col(col)
    row = df.agg(*[F.avg(c[i]).alias(f"m{i}") for i in range(width)],
                 *[F.stddev_pop(c[i]).alias(f"s{i}") for i in range(width)]).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(width)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(width)]
    return means, stds


def apply_scaling(df: DataFrame, means: list[float], stds: list[float], col: str = "features",
                  out: str = "scaled") -> DataFrame:
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in stds])
    return df.withColumn(out, F.transform(F.col(col), lambda x, i: (x - m[i]) / s[i]))
