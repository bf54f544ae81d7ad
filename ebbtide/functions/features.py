"""Per-snapshot derived features as column expressions.

Each function takes column names (defaulting to the churn preset) and returns
a Column, so the same formulas serve the feature table, request scoring and
streams. Division is floating point; a NULL operand or a zero denominator
gives NULL. Term order is kept as written: it decides the last bit of a double.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide import preset


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def _d(name: str | Column) -> Column:
    return _c(name).cast("double")


def charges_per_tenure(charges="monthly_charges", tenure="tenure_months") -> Column:
    return F.try_divide(_d(charges), _d(tenure) + F.lit(1.0))


def total_vs_expected_ratio(total="total_charges", charges="monthly_charges", tenure="tenure_months") -> Column:
    return F.try_divide(_d(total), _d(charges) * _d(tenure) + F.lit(1.0))


def logins_per_feature(logins="num_logins_last_30d", used="num_features_used") -> Column:
    return F.try_divide(_d(logins), _d(used) + F.lit(1.0))


def calls_per_tenure(calls="num_support_calls_3m", tenure="tenure_months") -> Column:
    return F.try_divide(_d(calls), _d(tenure) + F.lit(1.0))


def flag(test: Column) -> Column:
    """A boolean test as 0/1, NULL on NULL input."""
    return test.cast("int")


def is_dormant(days="last_login_days_ago", limit: int = 30) -> Column:
    return flag(_c(days) > F.lit(limit))


def is_promoter(nps="nps_score") -> Column:
    return flag(_c(nps) >= F.lit(9))


def is_detractor(nps="nps_score") -> Column:
    return flag(_c(nps) <= F.lit(6))


def is_long_tenure(tenure="tenure_months") -> Column:
    return flag(_c(tenure) >= F.lit(24))


def engagement_score(logins="num_logins_last_30d", used="num_features_used",
                     open_rate="email_open_rate") -> Column:
    return (_d(logins) * F.lit(0.4) + _d(used) * F.lit(0.3)) + _d(open_rate) * F.lit(10.0) * F.lit(0.3)


def support_distress_score(calls="num_support_calls_3m", complaints="num_complaints_6m",
                           billing="billing_issues_flag", late="num_late_payments") -> Column:
    """Integer score; computed in 64 bits and NULL if it leaves the int range."""
    total = (_c(calls).cast("long") * F.lit(2) + _c(complaints).cast("long") * F.lit(3)
             + _c(billing).cast("long") * F.lit(2) + _c(late).cast("long"))
    return total.try_cast("int")


def risk_composite(calls="num_support_calls_3m", complaints="num_complaints_6m",
                   open_rate="email_open_rate", days="last_login_days_ago",
                   late="num_late_payments") -> Column:
    """Unclamped weighted risk score."""
    return (
        _d(calls) * F.lit(0.25)
        + _d(complaints) * F.lit(0.20)
        + (F.lit(1.0) - _d(open_rate)) * F.lit(0.15)
        + (_d(days) / F.lit(90.0)) * F.lit(0.20)
        + _d(late) * F.lit(0.20)
    )


def nps_group(nps="nps_score") -> Column:
    n = _c(nps)
    return F.when(n >= 9, "promoter").when(n >= 7, "passive").otherwise("detractor")


def tenure_bucket(tenure="tenure_months") -> Column:
    t = _c(tenure)
    return (F.when(t < 6, "new").when(t < 12, "growing").when(t < 24, "established")
            .otherwise("loyal"))


def fixed_code(value: str | Column, codes: dict[str, int]) -> Column:
    """Exact-match lookup in a fixed code table; unknown, empty or NULL -> 0.

    The codes never depend on the data (unlike a fitted string indexer).
    """
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    return F.coalesce(F.try_element_at(table, _c(value)), F.lit(0)).cast("int")


def plan_encoded(plan="plan") -> Column:
    return fixed_code(plan, preset.PLAN_CODES)


def contract_encoded(contract="contract_type") -> Column:
    return fixed_code(contract, preset.CONTRACT_CODES)


def payment_encoded(payment="payment_method") -> Column:
    return fixed_code(payment, preset.PAYMENT_CODES)


def ratio_columns() -> dict[str, Column]:
    return {
        "charges_per_tenure": charges_per_tenure(),
        "total_vs_expected_ratio": total_vs_expected_ratio(),
        "logins_per_feature": logins_per_feature(),
        "calls_per_tenure": calls_per_tenure(),
        "is_dormant": is_dormant(),
        "is_promoter": is_promoter(),
        "is_detractor": is_detractor(),
        "is_long_tenure": is_long_tenure(),
    }


def score_columns() -> dict[str, Column]:
    return {
        "engagement_score": engagement_score(),
        "support_distress_score": support_distress_score(),
        "risk_composite": risk_composite(),
        "nps_group": nps_group(),
        "tenure_bucket": tenure_bucket(),
    }


def encoding_columns() -> dict[str, Column]:
    return {
        "plan_encoded": plan_encoded(),
        "contract_encoded": contract_encoded(),
        "payment_encoded": payment_encoded(),
    }


def risk_tier(p: str | Column) -> Column:
    """low / medium / high / critical by the preset's upper bounds."""
    col = _c(p)
    expr = None
    for bound, name in preset.RISK_TIERS:
        expr = F.when(col < bound, name) if expr is None else expr.when(col < bound, name)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(preset.TOP_TIER))
