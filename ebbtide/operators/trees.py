"""Tree ensembles stored as data: scoring and exact path-dependent attributions.

A model is a node table (model_version, tree_id, node_id, feature, threshold,
yes_child, no_child, missing_child, leaf_value, cover) plus a registry row
(base_score, feature_names). The node table of a version is small and does
not grow with the data; it is size-checked, collected once and shipped to the
executors as a broadcast variable. Rows stay distributed: each Arrow batch is
scored and explained with NumPy inside its task.

Attributions use the leaf-path form of path-dependent TreeSHAP: the expected
output given features S is a sum over leaves of
leaf_value * prod over the path's features f of (f in S ? o_f(x) : z_f), where
o_f(x) is 1 when x follows the path at every split on f and z_f the product of
the path's cover fractions at those splits. Each leaf is a product game, whose
Shapley values depend only on the 0/1 pattern of o over the path's distinct
features; they are tabulated once per path and looked up per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.session import ship_package

# Upper bound on nodes collected for one model; larger tables are rejected.
MAX_MODEL_NODES = 2_000_000


@dataclass
class Ensemble:
    version: str
    base_score: float
    feature_names: list[str]
    # Flat node arrays over all trees; children are global node indices.
    feature: np.ndarray
    threshold: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    missing: np.ndarray
    leaf_value: np.ndarray
    is_leaf: np.ndarray
    roots: np.ndarray
    max_depth: int
    cover: np.ndarray | None = None
    decision_threshold: float | None = None
    # Set when the ensemble is first explained.
    paths: list = field(default_factory=list)
    expected_value: float = 0.0


def build_ensemble(version: str, base_score: float, names: list[str], nodes: pd.DataFrame,
                   decision_threshold: float | None = None) -> Ensemble:
    nodes = nodes.drop_duplicates(["tree_id", "node_id"]).sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    index = {(t, n): i for i, (t, n) in enumerate(zip(nodes.tree_id, nodes.node_id))}
    pos = {name: i for i, name in enumerate(names)}

    def child(col):
        return np.array([index.get((t, int(c)), -1) if pd.notna(c) else -1
                         for t, c in zip(nodes.tree_id, nodes[col])], dtype=np.int64)

    is_leaf = nodes.feature.isna().to_numpy()
    feat = np.array([pos.get(f, -1) if isinstance(f, str) else -1 for f in nodes.feature], dtype=np.int64)
    if np.any((feat < 0) & ~is_leaf):
        raise ValueError(f"model {version} splits on a feature outside its feature list")
    ens = Ensemble(
        version=version, base_score=float(base_score), feature_names=list(names),
        feature=feat, threshold=nodes.threshold.fillna(0.0).to_numpy(dtype=np.float64),
        yes=child("yes_child"), no=child("no_child"), missing=child("missing_child"),
        leaf_value=nodes.leaf_value.fillna(0.0).to_numpy(dtype=np.float64), is_leaf=is_leaf,
        roots=np.array([index[(t, 0)] for t in sorted(nodes.tree_id.unique())], dtype=np.int64), max_depth=0,
        cover=nodes.cover.to_numpy(dtype=np.float64), decision_threshold=decision_threshold,
    )
    level = ens.roots
    while len(inner := level[~ens.is_leaf[level]]):
        level = np.concatenate([ens.yes[inner], ens.no[inner]])
        ens.max_depth += 1
    return ens


def _extract_paths(ens: Ensemble) -> None:
    """Root-to-leaf paths with per-feature cover fractions; sets the expected value."""
    expected, cover = 0.0, ens.cover
    for root in ens.roots:
        stack = [(int(root), [])]
        while stack:
            node, edges = stack.pop()
            if ens.is_leaf[node]:
                feats: dict[int, list] = {}
                for split, kid, frac in edges:
                    feats.setdefault(int(ens.feature[split]), []).append((split, kid, frac))
                order = list(feats)
                z = np.array([np.prod([e[2] for e in feats[f]]) for f in order])
                expected += ens.leaf_value[node] * float(np.prod(z)) if order else ens.leaf_value[node]
                ens.paths.append({
                    "features": np.array(order, dtype=np.int64),
                    "edges": [[(e[0], e[1]) for e in feats[f]] for f in order],
                    "z": z, "leaf": float(ens.leaf_value[node]), "table": None, "root": int(root),
                })
                continue
            y, n = int(ens.yes[node]), int(ens.no[node])
            total = cover[y] + cover[n]
            for kid in (y, n):
                frac = cover[kid] / total if total > 0 else 0.5
                stack.append((kid, edges + [(node, kid, frac)]))
    ens.expected_value = expected


def _shapley_table(z: np.ndarray) -> np.ndarray:
    """Shapley values of the product game v(S) = prod_f (f in S ? o_f : z_f)
    for every 0/1 pattern of o: array [2^m, m] (row = pattern bits)."""
    m = len(z)
    patterns = np.arange(2**m)
    o = ((patterns[:, None] >> np.arange(m)[None, :]) & 1).astype(np.float64)  # [P, m]
    weights = np.array([factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)])
    out = np.zeros((2**m, m))
    for i in range(m):
        coef = np.zeros((2**m, m))
        coef[:, 0] = 1.0
        for j in range(m):
            if j == i:
                continue
            shifted = np.zeros_like(coef)
            shifted[:, 1:] = coef[:, :-1] * o[:, j:j + 1]
            coef = coef * z[j] + shifted
        out[:, i] = (o[:, i] - z[i]) * (coef @ weights)
    return out


def load_ensembles(model_trees: DataFrame, registry: DataFrame, versions: list[str] | None = None,
                   max_nodes: int = MAX_MODEL_NODES) -> dict[str, Ensemble]:
    """Collect the node tables of the given versions (default: every version
    with trees) after checking their size."""
    trees = model_trees
    if versions is not None:
        trees = trees.filter(F.col("model_version").isin(versions))
    n = trees.count()
    if n > max_nodes:
        raise ValueError(f"{n} tree nodes exceed the collect limit of {max_nodes}")
    nodes = trees.toPandas()
    threshold = F.col("decision_threshold") if "decision_threshold" in registry.columns else F.lit(None)
    reg = {r["model_version"]: r for r in registry.select("model_version", "base_score", "feature_names", threshold.cast("double").alias("threshold")).collect()}
    out = {}
    for version, group in nodes.groupby("model_version"):
        if version in reg:
            row = reg[version]
            out[version] = build_ensemble(version, row["base_score"], row["feature_names"], group, row["threshold"])
    return out


def _matrix(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.stack([np.asarray(v, dtype=np.float64) if v is not None else np.full(width, np.nan) for v in series])


def margins(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Sum of reached leaf values plus base score, for every row of x."""
    out = np.full(x.shape[0], ens.base_score)
    rows = np.arange(x.shape[0])
    for root in ens.roots:
        node = np.full(x.shape[0], root)
        for _ in range(ens.max_depth + 1):
            leaf = ens.is_leaf[node]
            if leaf.all():
                break
            v = x[rows, np.where(leaf, 0, ens.feature[node])]
            nxt = np.where(np.isnan(v), ens.missing[node], np.where(v < ens.threshold[node], ens.yes[node], ens.no[node]))
            node = np.where(leaf, node, nxt)
        out += ens.leaf_value[node]
    return out


def attributions(ens: Ensemble, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Per-feature Shapley contributions [rows, features] and the base value."""
    if not ens.paths:
        _extract_paths(ens)
    n = x.shape[0]
    contrib = np.zeros((n, len(ens.feature_names)))
    splits = np.flatnonzero(~ens.is_leaf)
    vals = x[:, ens.feature[splits]]
    choice = np.where(np.isnan(vals), ens.missing[splits],
                      np.where(vals < ens.threshold[splits], ens.yes[splits], ens.no[splits]))
    col_of = {int(s): i for i, s in enumerate(splits)}
    for path in ens.paths:
        feats = path["features"]
        if len(feats) == 0:
            continue
        if path["table"] is None:
            path["table"] = _shapley_table(path["z"]) * path["leaf"]
        pattern = np.zeros(n, dtype=np.int64)
        for j, edges in enumerate(path["edges"]):
            follow = np.ones(n, dtype=bool)
            for split, kid in edges:
                follow &= choice[:, col_of[split]] == kid
            pattern |= follow.astype(np.int64) << j
        contrib[:, feats] += path["table"][pattern]
    return contrib, ens.base_score + ens.expected_value


def with_margins(features: DataFrame, ensembles: dict[str, Ensemble], features_col: str = "features") -> DataFrame:
    """Add margins: one per ensemble, in order of their names."""
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast([ensembles[v] for v in sorted(ensembles)])
    width = len(next(iter(ensembles.values())).feature_names) if ensembles else 0

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _margins(col: pd.Series) -> pd.Series:
        x = _matrix(col, width)
        return pd.Series(list(np.column_stack([margins(e, x) for e in bc.value])) if len(x) and bc.value else [[]] * len(x))

    return features.withColumn("margins", _margins(F.col(features_col)))


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_versions(features: DataFrame, ensembles: dict[str, Ensemble], features_col: str = "features",
                   keep: list[str] = ("event_id",)) -> DataFrame:
    """One row per (input row, version): margin and probability 1/(1+e^-margin)."""
    scored = with_margins(features.select(*{*keep, features_col}), ensembles, features_col)
    scored = scored.select(*keep, F.posexplode("margins").alias("_i", "margin"))
    names = F.array(*[F.lit(v) for v in sorted(ensembles)])
    return scored.select(*keep, F.element_at(names, F.col("_i") + 1).alias("model_version"), "margin",
                         probability(F.col("margin")).alias("probability"))


def explain(features: DataFrame, ens: Ensemble, features_col: str = "features",
            keep: list[str] = ("event_id",)) -> DataFrame:
    """Add base (expected margin) and contributions (per feature, model order)."""
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ens)
    width = len(ens.feature_names)
    schema = T.StructType([T.StructField("base", T.DoubleType()),
                           T.StructField("contributions", T.ArrayType(T.DoubleType()))])

    @F.pandas_udf(schema)
    def _explain(col: pd.Series) -> pd.DataFrame:
        x = _matrix(col, width)
        e = bc.value
        contrib, base = attributions(e, x) if len(x) else (np.zeros((0, width)), 0.0)
        return pd.DataFrame({"base": np.full(len(x), base), "contributions": list(contrib)})

    return features.select(*keep, _explain(F.col(features_col)).alias("_e")).select(
        *keep, "_e.base", "_e.contributions")


def top_factors(contributions: str, values: str, names: list[str], n: int = 5):
    """The n features with the largest absolute contribution (ties in model
    order): feature, impact and value rounded to 4 places, and direction."""
    idx = F.sequence(F.lit(0), F.lit(len(names) - 1))
    name_arr = F.array(*[F.lit(x) for x in names])
    items = F.transform(idx, lambda i: F.struct(
        (-F.abs(F.element_at(F.col(contributions), i + 1))).alias("k"), i.alias("i"),
        F.element_at(name_arr, i + 1).alias("feature"),
        F.element_at(F.col(contributions), i + 1).alias("c"),
        F.element_at(F.col(values), i + 1).alias("v"),
    ))
    top = F.slice(F.array_sort(items), 1, n)
    return F.transform(top, lambda s: F.struct(
        s["feature"].alias("feature"), F.round(s["c"], 4).alias("impact"),
        F.when(s["c"] > 0, F.lit("increases_churn_risk")).otherwise(F.lit("decreases_churn_risk")).alias("direction"),
        F.round(s["v"], 4).alias("value"),
    ))


def global_importance(explained: DataFrame, names: list[str], contributions: str = "contributions") -> DataFrame:
    """Mean absolute contribution per feature, from one aggregate with a
    column per feature (no explode)."""
    c = F.col(contributions)
    agg = explained.agg(*[F.avg(F.abs(F.element_at(c, i + 1))).alias(f"f{i}") for i in range(len(names))])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(nm).alias("feature"), F.coalesce(F.col(f"f{i}"), F.lit(0.0)).alias("mean_abs_shap"))
        for i, nm in enumerate(names)
    ])).alias("_g")).select("_g.feature", "_g.mean_abs_shap")


def ranked_importance(importance: DataFrame, k: int | None = None) -> DataFrame:
    """rank by mean_abs_shap descending, ties by feature name; top k if given."""
    ordered = importance.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    if k is not None:
        ordered = ordered.limit(k)
    # At most one row per model feature: a single-partition rank is bounded.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap")
