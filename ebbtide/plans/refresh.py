"""Incremental refresh of the stored feature table after new events arrive.

Late events change the windows and previous charges of a customer's later
snapshots, so every snapshot of an affected customer is recomputed from all of
that customer's raw rows; other customers' rows are untouched. Only the hash
buckets holding affected customers are written anew; publishing them replaces
those buckets at once, and a refresh that fails changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.plans.features import (BUCKET, FEATURE_TABLE_COLUMNS, TABLE, build_features, customer_bucket, publish_features,
                                    published_features)
from ebbtide.sources.published import Workspace


def recompute_affected(raw_all: DataFrame, added: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(affected customer ids, their recomputed feature rows)."""
    affected = added.select("customer_id").distinct()
    rows = raw_all.join(affected, "customer_id", "left_semi")
    return affected, build_features(rows)


def refresh_feature_table(raw_all: DataFrame, added: DataFrame, workspace: Workspace) -> DataFrame:
    """Bring the published feature table up to date.

    raw_all: every raw row including the added ones; added: rows just appended.
    """
    affected, recomputed = recompute_affected(raw_all, added)
    touched = [r[0] for r in affected.select(customer_bucket().alias(BUCKET)).distinct().collect()]  # at most CUSTOMER_BUCKETS
    if not touched:
        return published_features(workspace)
    stored = workspace.table(TABLE, BUCKET).filter(F.col(BUCKET).isin(touched))
    kept = stored.join(affected, "customer_id", "left_anti").select(*FEATURE_TABLE_COLUMNS)
    return publish_features(kept.unionByName(recomputed), workspace, touched)
