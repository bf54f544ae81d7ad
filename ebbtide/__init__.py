"""ebbtide: customer-retention analytics on Spark.

Ingests JSON snapshot events exactly once, builds per-snapshot churn features
with customer-history windows, measures drift, computes ranking and
classification metrics, scores and explains tree ensembles stored as data,
validates and scores request tables or streams, and trains and gates models
with Spark ML. Every operator is a DataFrame -> DataFrame function.
"""

__all__ = ["preset"]
