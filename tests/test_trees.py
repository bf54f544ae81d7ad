"""Tree scoring and attributions: additivity on the stored models and exact
agreement with brute-force Shapley values on small trees built here."""

from __future__ import annotations

import itertools
from math import factorial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbtide import jobs
from ebbtide.operators import trees


def _tiny_model(spark):
    # Two small trees over three features; covers add up at every split.
    rows = [
        ("v", 0, 0, "a", 0.5, 1, 2, 1, None, 10.0),
        ("v", 0, 1, "b", 1.0, 3, 4, 4, None, 6.0),
        ("v", 0, 2, None, None, None, None, None, 0.7, 4.0),
        ("v", 0, 3, "a", 0.2, 5, 6, 5, None, 2.0),
        ("v", 0, 4, None, None, None, None, None, -0.3, 4.0),
        ("v", 0, 5, None, None, None, None, None, 0.1, 1.0),
        ("v", 0, 6, None, None, None, None, None, 0.9, 1.0),
        ("v", 1, 0, "c", 3.0, 1, 2, 2, None, 8.0),
        ("v", 1, 1, None, None, None, None, None, -0.5, 5.0),
        ("v", 1, 2, "b", 2.0, 3, 4, 3, None, 3.0),
        ("v", 1, 3, None, None, None, None, None, 0.25, 1.0),
        ("v", 1, 4, None, None, None, None, None, 1.5, 2.0),
    ]
    schema = ("model_version string, tree_id int, node_id int, feature string, threshold double, yes_child int, "
              "no_child int, missing_child int, leaf_value double, cover double")
    nodes = spark.createDataFrame(rows, schema)
    reg = spark.createDataFrame([("v", 0.1, ["a", "b", "c"])],
                                "model_version string, base_score double, feature_names array<string>")
    return trees.load_ensembles(nodes, reg)["v"], nodes.toPandas()


def _expected(nodes, tree, node, x, subset):
    row = nodes[(nodes.tree_id == tree) & (nodes.node_id == node)].iloc[0]
    if pd.isna(row.feature):
        return row.leaf_value
    kids = {int(row.yes_child), int(row.no_child)}
    idx = {"a": 0, "b": 1, "c": 2}[row.feature]
    if idx in subset:
        v = x[idx]
        nxt = int(row.missing_child) if np.isnan(v) else (int(row.yes_child) if v < row.threshold else int(row.no_child))
        return _expected(nodes, tree, nxt, x, subset)
    cov = {k: nodes[(nodes.tree_id == tree) & (nodes.node_id == k)].cover.iloc[0] for k in kids}
    total = sum(cov.values())
    return sum(cov[k] / total * _expected(nodes, tree, k, x, subset) for k in kids)


def _brute_force(nodes, x, m=3):
    phi = np.zeros(m)
    for t in nodes.tree_id.unique():
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for r in range(len(others) + 1):
                for s in itertools.combinations(others, r):
                    w = factorial(len(s)) * factorial(m - len(s) - 1) / factorial(m)
                    phi[i] += w * (_expected(nodes, t, 0, x, set(s) | {i}) - _expected(nodes, t, 0, x, set(s)))
    base = 0.1 + sum(_expected(nodes, t, 0, x, set()) for t in nodes.tree_id.unique())
    return phi, base


@pytest.mark.parametrize("x", [[0.1, 0.5, 1.0], [0.3, 2.5, 4.0], [0.9, 0.1, 2.9], [0.15, np.nan, 3.5]])
def test_attributions_match_brute_force(spark, x):
    ens, nodes = _tiny_model(spark)
    xs = np.array([x], dtype=float)
    contrib, base = trees.attributions(ens, xs)
    phi, want_base = _brute_force(nodes, xs[0])
    assert base == pytest.approx(want_base, abs=1e-12)
    assert contrib[0] == pytest.approx(phi, abs=1e-12)
    assert base + contrib[0].sum() == pytest.approx(trees.margins(ens, xs)[0], abs=1e-12)


def test_stored_model_additivity(spark, sf_dir):
    attr = jobs.tree_attributions(spark, sf_dir)
    scores = jobs.score_snapshots(spark, sf_dir).filter(F.col("model_version") == "14")
    j = attr.join(scores, "event_id").select(
        (F.col("base") + F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b) - F.col("margin")).alias("d"))
    worst = j.agg(F.max(F.abs("d"))).first()[0]
    assert worst < 1e-9
    assert attr.count() == jobs.feature_matrix(spark, sf_dir).count()


def test_scores_follow_traversal_rules(spark, sf_dir):
    scored = jobs.score_snapshots(spark, sf_dir)
    versions = {r[0] for r in scored.select("model_version").distinct().collect()}
    assert versions == {"13", "14", "15"}
    bad = scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0


def test_top_factors_order_and_shape(spark, sf_dir):
    top = jobs.top_risk_factors(spark, sf_dir).limit(50).collect()
    for r in top:
        f = r["top_risk_factors"]
        assert len(f) == 5
        mags = [abs(e["impact"]) for e in f]
        assert mags == sorted(mags, reverse=True)
        for e in f:
            assert e["direction"] == ("increases_churn_risk" if e["impact"] > 0 else "decreases_churn_risk") or e["impact"] == 0


def test_importance_ranked_and_exported(spark, scratch):
    # Mean absolute contributions: a (1 + 3) / 2, b (4 + 0) / 2, c (0.5 + 0.5) / 2.
    explained = spark.createDataFrame([([1.0, -4.0, 0.5],), ([-3.0, 0.0, -0.5],)], "contributions array<double>")
    importance = trees.global_importance(explained, ["b", "a", "c"])
    assert {tuple(r) for r in importance.collect()} == {("b", 2.0), ("a", 2.0), ("c", 0.5)}
    assert [tuple(r) for r in trees.ranked_importance(importance, 2).orderBy("rank").collect()] == [(1, "a", 2.0), (2, "b", 2.0)]
    path = f"{scratch}/importance"
    jobs.export_importance(importance, path)
    assert [r["value"] for r in spark.read.text(path).collect()] == ["feature,mean_abs_shap", "a,2.0", "b,2.0", "c,0.5"]
