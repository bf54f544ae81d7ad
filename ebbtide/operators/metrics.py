"""Ranking and classification metrics of scored, labelled rows, per group.

Rows are first reduced to one row per (group, distinct score) with class
counts (a map-side combined aggregate); exact AUC and average precision then
need only exclusive prefix sums over scores (see ``ranking``), so no step
holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import preset
from ebbtide.operators.ranking import exclusive_prefix

GROUP = ["model_version", "eval_set", "fold"]


def score_counts(df: DataFrame, keys: list[str], score: str = "score", label: str = "churned") -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score."""
    lab = F.col(label)
    return df.groupBy(*keys, F.col(score).alias("_score")).agg(
        F.sum(F.when(lab == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(lab == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def _with_prefix(df, keys, score, label):
    counts = score_counts(df, keys, score, label)
    return exclusive_prefix(counts, keys, "_score", ["pos", "neg"])


def roc_auc(df: DataFrame, keys: list[str] = GROUP, score: str = "score", label: str = "churned") -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked
    correctly, ties counting one half. NULL when a class is absent."""
    pref = _with_prefix(df, keys, score, label)
    agg = pref.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below").cast("double") + F.col("neg") * 0.5)).alias("_num"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*keys, F.when(pairs > 0, F.col("_num") / pairs).alias("auc"), "positives", "negatives")


def average_precision(df: DataFrame, keys: list[str] = GROUP, score: str = "score",
                      label: str = "churned") -> DataFrame:
    """Step-wise average precision: sum over distinct score cuts (descending)
    of recall gain times precision at the cut; NULL without positives."""
    pref = _with_prefix(df, keys, score, label)
    tot = pref.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    j = pref.alias("p").join(
        tot.alias("t"),
        [F.col(f"p.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "left",
    ).select("p.*", "t._P", "t._N")
    tp = F.col("_P") - F.col("pos_below")
    fp = F.col("_N") - F.col("neg_below")
    term = (F.col("pos") / F.col("_P").cast("double")) * (tp / (tp + fp).cast("double"))
    agg = j.groupBy(*keys).agg(F.sum(F.when(F.col("pos") > 0, term).otherwise(0.0)).alias("_ap"),
                               F.max("_P").alias("_P"))
    return agg.select(*keys, F.when(F.col("_P") > 0, F.col("_ap")).alias("ap"))


def approx_roc_auc(df: DataFrame, keys: list[str] = GROUP, score: str = "score", label: str = "churned",
                   bins: int = 1000) -> DataFrame:
    """ROC AUC from a score histogram, pairs inside one bin counting one half.

    Bins are cut at quantiles of each group's negatives, and a score equal to a
    cut has a bin of its own. So a bin of different scores holds little more
    than 1 / ``bins`` of the negatives, and the error stays below that share
    however close together the scores lie. Class counts are exact; the histogram
    size per group is bounded whatever the row count.
    """
    shares = [i / bins for i in range(bins + 1)]
    negatives = F.when(F.col(label) == 1, None).otherwise(F.col(score).cast("double"))
    cuts = df.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.percentile_approx(negatives, shares, 10 * bins))).alias("_cuts"))
    # Every 32nd cut leads to the short run of cuts around a score.
    cuts = cuts.withColumn("_coarse", F.filter("_cuts", lambda _, i: i % 32 == 0))
    rows = df.select(*keys, F.col(label), F.col(score).cast("double").alias("_x"))
    placed = rows.alias("r").join(cuts.alias("c"), [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]).select(
        "r.*", "_cuts", "_coarse")
    x = F.col("_x")
    run = F.greatest(F.size(F.filter("_coarse", lambda c: c < x)) - 1, F.lit(0)) * 32
    near = F.slice("_cuts", run + 1, F.lit(33))
    below = run + F.size(F.filter(near, lambda c: c < x))
    place = F.coalesce(2 * below + F.exists(near, lambda c: c == x).cast("int"), F.lit(0))
    return roc_auc(placed.select(*keys, label, F.when(x.isNotNull(), place).alias("_bin")), keys, "_bin", label)


def confusion_matrix(df: DataFrame, keys: list[str] = GROUP, score: str = "score", label: str = "churned",
                     threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp per group; a score equal to the threshold is positive."""
    pred = F.col(score) >= F.lit(threshold)
    lab = F.col(label) == 1
    return df.groupBy(*keys).agg(
        F.count_if(~lab & ~pred).alias("tn"),
        F.count_if(~lab & pred).alias("fp"),
        F.count_if(lab & ~pred).alias("fn"),
        F.count_if(lab & pred).alias("tp"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, keys: list[str] = GROUP, score: str = "score",
                          label: str = "churned", threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """Precision, recall, F1 and support per group and class (0 and 1); 0/0 -> 0."""
    cm = confusion_matrix(df, keys, score, label, threshold)
    per_class = cm.select(*keys, F.explode(F.array(
        F.struct(F.lit(0).alias("class"), F.col("tn").alias("hit"), F.col("fn").alias("wrong_pred"),
                 F.col("fp").alias("missed")),
        F.struct(F.lit(1).alias("class"), F.col("tp").alias("hit"), F.col("fp").alias("wrong_pred"),
                 F.col("fn").alias("missed")),
    )).alias("_c")).select(*keys, "_c.*")
    precision = _ratio(F.col("hit"), F.col("hit") + F.col("wrong_pred"))
    recall = _ratio(F.col("hit"), F.col("hit") + F.col("missed"))
    out = per_class.select(*keys, "class", precision.alias("precision"), recall.alias("recall"),
                           (F.col("hit") + F.col("missed")).cast("long").alias("support"))
    f1 = _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select(*keys, "class", "precision", "recall", f1.alias("f1"), "support")


def churn_class_metrics(df: DataFrame, keys: list[str], score: str = "score", label: str = "churned",
                        threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """Precision, recall and F1 of class 1 per group."""
    rep = classification_report(df, keys, score, label, threshold)
    return rep.filter(F.col("class") == 1).select(*keys, "precision", "recall", "f1")


def _join_keys(a: DataFrame, b: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    cond = [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys]
    b_cols = [c for c in b.columns if c not in keys]
    return a.alias("_a").join(b.alias("_b"), cond, how).select("_a.*", *[F.col(f"_b.{c}") for c in b_cols])


def cv_summary(df: DataFrame, score: str = "score", label: str = "churned",
               threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """Per model version: folds present, mean and population std of per-fold
    AUC (folds with NULL AUC left out) and F1."""
    cv = df.filter(F.col("eval_set") == "cv")
    keys = ["model_version", "fold"]
    per_fold = _join_keys(roc_auc(cv, keys, score, label), churn_class_metrics(cv, keys, score, label, threshold),
                          keys)
    return per_fold.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"),
        F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"),
    )


def model_evaluation(df: DataFrame, keys: list[str] = ("model_version",), score: str = "score",
                     label: str = "churned", threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """Held-out metrics per model: AUC, average precision, and class-1 F1,
    precision and recall at the threshold."""
    keys = list(keys)
    auc = roc_auc(df, keys, score, label).select(*keys, F.col("auc").alias("test_auc_roc"))
    ap = average_precision(df, keys, score, label).select(*keys, F.col("ap").alias("test_avg_precision"))
    cls = churn_class_metrics(df, keys, score, label, threshold)
    out = _join_keys(_join_keys(auc, ap, keys), cls, keys)
    return out.select(
        *keys, "test_auc_roc", "test_avg_precision", F.col("f1").alias("test_f1"),
        F.lit(float(threshold)).alias("test_threshold"),
        F.col("precision").alias("test_precision_churn"), F.col("recall").alias("test_recall_churn"),
    )


def promotion_decision(new_auc, prod_auc, min_gain: float = preset.PROMOTION_MIN_GAIN):
    return F.when(new_auc >= prod_auc + F.lit(min_gain), F.lit("promote_model")).otherwise(F.lit("skip_promotion"))


def promotion_gate(holdout: DataFrame, registry: DataFrame, challenger: str,
                   min_gain: float = preset.PROMOTION_MIN_GAIN) -> DataFrame:
    """Compare challenger and production AUC on the holdout rows both scored.

    Without a production version, prod_auc is 0.0 and champion_version NULL.
    """
    champ = registry.filter(F.col("stage") == "Production").select(F.col("model_version").alias("champion"))
    champ = champ.agg(F.max("champion").alias("champion_version"))
    hold = holdout.filter(F.col("eval_set") == "holdout")
    chal_rows = hold.filter(F.col("model_version") == challenger)
    champ_rows = hold.join(F.broadcast(champ), F.col("model_version") == F.col("champion_version")).drop(
        "champion_version")
    # Without a champion the challenger is measured on all of its holdout rows.
    champ_ids = champ_rows.select("event_id").distinct().withColumn("_in", F.lit(True))
    has_champ = champ.select(F.col("champion_version").isNotNull().alias("_has"), F.lit(1).alias("_k"))
    chal_kept = (chal_rows.join(champ_ids, "event_id", "left").withColumn("_k", F.lit(1))
                 .join(F.broadcast(has_champ), "_k").filter(F.col("_in").isNotNull() | ~F.col("_has"))
                 .drop("_in", "_k", "_has"))
    versus = chal_kept.withColumn("_role", F.lit("new")).unionByName(
        champ_rows.join(chal_rows.select("event_id"), "event_id", "left_semi").withColumn("_role", F.lit("prod")))
    aucs = roc_auc(versus, ["_role"]).groupBy().agg(
        F.max(F.when(F.col("_role") == "new", F.col("auc"))).alias("new_auc"),
        F.max(F.when(F.col("_role") == "prod", F.col("auc"))).alias("prod_auc"),
    )
    one = champ.withColumn("_k", F.lit(1)).join(aucs.withColumn("_k", F.lit(1)), "_k", "full").drop("_k")
    prod = F.when(F.col("champion_version").isNull(), F.lit(0.0)).otherwise(F.col("prod_auc"))
    return one.select(
        F.lit(challenger).alias("challenger_version"), "champion_version", "new_auc",
        prod.alias("prod_auc"),
    ).withColumn("decision", promotion_decision(F.col("new_auc"), F.col("prod_auc"), min_gain))


def promoted_registry(registry: DataFrame, gate: DataFrame) -> DataFrame:
    """The registry after a gate decision: on promote the challenger becomes
    Production and the former champion Archived; otherwise unchanged."""
    g = gate.select("challenger_version", "champion_version", "decision")
    j = registry.withColumn("_k", F.lit(1)).join(F.broadcast(g.withColumn("_k", F.lit(1))), "_k", "left")
    promote = F.col("decision") == "promote_model"
    stage = (F.when(promote & (F.col("model_version") == F.col("challenger_version")), F.lit("Production"))
             .when(promote & (F.col("model_version") == F.col("champion_version")), F.lit("Archived"))
             .otherwise(F.col("stage")))
    return j.withColumn("stage", stage).select(*registry.columns)
