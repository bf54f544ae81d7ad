"""Scoring requests: validation, serving defaults, model vectors, and batch or
streaming scoring with explanations.

Every request row yields exactly one output row: a prediction, or an error
naming every failing field. The plan is narrow -- parse, derive, score with a
broadcast model inside Arrow batches -- with no shuffle and no row limit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide import preset
from ebbtide.functions import features as fx
from ebbtide.functions.parse import DECIMAL_LITERAL, is_single_json_value, number_text, string_field
from ebbtide.operators import trees
from ebbtide.session import ship_package

REQUEST_KEYS = ["request_id", "received_at"]


def _trim_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# A whole decimal literal: integer fields accept 12 and 12.0, not 12.5.
WHOLE_LITERAL = r"^-?[0-9]+(\.0+)?\z"


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Parse each body once and add, per field, whether it is present, whether
    it passes the type rule, and its value (decimal).

    ``json_tuple`` reads every field as text in one pass (numbers in JSON form,
    strings unquoted); being a generator it also keeps row filters on the
    results from being pushed below the parse. A variant parse supplies the two
    checks that need JSON types: the body is an object, customer_id a string.
    """
    names = [n for n, *_ in preset.REQUEST_FIELDS]
    texts = requests.select("*", F.json_tuple(F.col(body), *names).alias(*[f"_t_{n}" for n in names]))
    v = F.try_parse_json(F.col(body))
    staged = texts.withColumn("_v", v).withColumns({
        "_obj": F.coalesce(is_single_json_value(F.col(body), F.col("_v"))
                           & F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False)),
        **{f"_t_{n}": number_text(F.col(f"_t_{n}"), F.col(body)) for n in names},
        "_customer": string_field(F.col("_v"), "customer_id"),
    })
    cols = {"_customer": F.when(F.col("_obj"), F.col("_customer"))}
    for name, kind, _lo, _hi, _default in preset.REQUEST_FIELDS:
        t = F.col(f"_t_{name}")
        present = F.col("_obj") & t.isNotNull()
        typed = t.rlike(WHOLE_LITERAL if kind == "int" else DECIMAL_LITERAL)
        cols[f"_p_{name}"] = present
        cols[f"_ok_{name}"] = present & typed
        cols[f"_x_{name}"] = F.when(present & typed, t.try_cast("decimal(38,18)"))
    return staged.withColumns(cols)


def _in_range(x: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    # A number too large to compare is out of range.
    return F.coalesce(cond, F.lit(False))


def error_list(parsed: DataFrame) -> Column:
    """Sorted names of failing fields; ['body'] when the body is not an object."""
    checks = [F.when(F.coalesce(F.length(_trim_blanks(F.col("_customer"))), F.lit(0)) == 0, F.lit("customer_id"))]
    for name, _kind, lo, hi, default in preset.REQUEST_FIELDS:
        present, ok, x = F.col(f"_p_{name}"), F.col(f"_ok_{name}"), F.col(f"_x_{name}")
        bad = (present & ~ok) | (ok & ~_in_range(x, lo, hi))
        if default is None:
            bad = bad | ~present
        checks.append(F.when(bad, F.lit(name)))
    fields = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return F.when(~F.col("_obj"), F.array(F.lit("body"))).otherwise(fields)


def validate_requests(requests: DataFrame) -> DataFrame:
    parsed = parse_requests(requests)
    errors = error_list(parsed)
    return parsed.select(*REQUEST_KEYS, (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def request_values(parsed: DataFrame) -> list[Column]:
    """The 18 numeric fields: typed value, the serving default when absent or
    null, NULL when the type rule fails; ranges are not applied."""
    out = []
    for name, kind, _lo, _hi, default in preset.REQUEST_FIELDS:
        x = F.col(f"_x_{name}")
        val = x.try_cast("int") if kind == "int" else x.cast("double")
        if default is not None:
            fill = F.lit(default).cast("int" if kind == "int" else "double")
            val = F.when(F.col("_obj") & ~F.col(f"_p_{name}"), fill).otherwise(val)
        out.append(val.alias(name))
    return out


def request_defaults(requests: DataFrame) -> DataFrame:
    parsed = parse_requests(requests)
    return parsed.select(*REQUEST_KEYS, F.col("_customer").alias("customer_id"), *request_values(parsed))


def serving_vector(names: list[str]) -> Column:
    """The model vector of a request: no history, so the rolling means are the
    current values, the previous charge is the current charge and the change 0."""
    derived = {**fx.ratio_columns(), **fx.score_columns()}
    history = {
        "rolling_avg_logins_30d": F.col("num_logins_last_30d"),
        "rolling_avg_support_calls": F.col("num_support_calls_3m"),
        "prev_monthly_charges": F.col("monthly_charges"),
        "charges_change_pct": F.lit(0.0),
    }
    parts = []
    for n in names:
        expr = history.get(n, derived.get(n, F.col(n)))
        parts.append(expr.cast("double"))
    return F.array(*parts)


def with_requests_checked(requests: DataFrame) -> DataFrame:
    """Request keys, customer id, errors, valid flag and the model vector."""
    parsed = parse_requests(requests)
    errors = error_list(parsed)
    values = parsed.select(*REQUEST_KEYS, F.col("_customer").alias("customer_id"), errors.alias("errors"),
                           *request_values(parsed))
    return values.withColumn("valid", F.size(F.col("errors")) == 0)


def serving_features(requests: DataFrame, names: list[str] = preset.FEATURES) -> DataFrame:
    checked = with_requests_checked(requests).filter(F.col("valid"))
    return checked.select(*REQUEST_KEYS, serving_vector(names).alias("features"))


def score_and_explain(df: DataFrame, ens: trees.Ensemble, features_col: str = "features") -> DataFrame:
    """Add margin and contributions from the model, in Arrow batches."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(ens)
    width = len(ens.feature_names)
    schema = T.StructType([T.StructField("margin", T.DoubleType()),
                           T.StructField("contributions", T.ArrayType(T.DoubleType()))])

    @F.pandas_udf(schema)
    def _score(col: pd.Series) -> pd.DataFrame:
        e = bc.value
        valid = col.notna().to_numpy()
        margin = np.full(len(col), np.nan)
        contrib = [None] * len(col)
        if valid.any():
            x = np.stack([np.asarray(v, dtype=np.float64) for v in col[valid]])
            m = trees.margins(e, x)
            c, _base = trees.attributions(e, x)
            margin[valid] = m
            idx = np.flatnonzero(valid)
            for k, i in enumerate(idx):
                contrib[i] = c[k]
        return pd.DataFrame({"margin": margin, "contributions": contrib})

    return df.withColumn("_s", _score(F.col(features_col))).withColumns(
        {"margin": F.col("_s.margin"), "contributions": F.col("_s.contributions")}).drop("_s")


PREDICTION_COLUMNS = ["request_id", "received_at", "customer_id", "churn_probability", "churn_prediction",
                      "risk_tier", "top_risk_factors", "model_version", "error"]


def batch_score(requests: DataFrame, ens: trees.Ensemble, model_label: str,
                threshold: float = preset.DECISION_THRESHOLD, top_n: int = preset.TOP_FACTORS) -> DataFrame:
    """One prediction or error per request row."""
    checked = with_requests_checked(requests)
    vec = F.when(F.col("valid"), serving_vector(ens.feature_names))
    scored = score_and_explain(checked.withColumn("features", vec), ens)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    ok = F.col("valid")
    factors = trees.top_factors("contributions", "features", ens.feature_names, top_n)
    return scored.select(
        *REQUEST_KEYS, "customer_id",
        F.when(ok, F.round(p, 4)).alias("churn_probability"),
        F.when(ok, p >= F.lit(threshold)).alias("churn_prediction"),
        F.when(ok, fx.risk_tier(p)).alias("risk_tier"),
        F.when(ok, factors).alias("top_risk_factors"),
        F.lit(model_label).alias("model_version"),
        F.when(~ok, F.concat(F.lit("invalid: "), F.array_join(F.col("errors"), ", "))).alias("error"),
    )


def prediction_messages(predictions: DataFrame) -> DataFrame:
    """(key, value): customer id and the prediction as a JSON object, NULLs
    written as JSON null."""
    body = F.struct(*[F.col(c) for c in PREDICTION_COLUMNS if c not in ("request_id", "received_at")])
    return predictions.select(F.col("customer_id").alias("key"),
                              F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
