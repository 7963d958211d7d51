"""Segments accounts by their seasonal energy usage profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit

from meterflow.execution import materialize, run_concurrently
from meterflow.plans.usage.energy import filter_billed_energy
from meterflow.sources.warehouse import TableSpec, Warehouse

QUARTERS = (1, 2, 3, 4)
SHARE_COLUMNS = [f"share_q{quarter}" for quarter in QUARTERS]
SEEDS = (1, 2, 3)

SEGMENTS = TableSpec(
    "usage_segments",
    ", ".join(
        [
            "segment_no int, accounts bigint",
            *(f"{share} double" for share in SHARE_COLUMNS),
        ]
    ),
)


def compute_seasonal_shares(account_usage: DataFrame) -> DataFrame:
    """Compute quarterly usage shares for each account with positive usage in all four quarters."""
    quarter_cols = [f"q{quarter}" for quarter in QUARTERS]
    return (
        filter_billed_energy(account_usage, "accountno", "reading_date")
        .groupBy("accountno")
        .agg(
            *(
                expr(
                    f"double(sum(usage_qty) FILTER (WHERE quarter(reading_date) = {q})) AS q{q}"
                )
                for q in QUARTERS
            )
        )
        .filter(" AND ".join(f"{q} > 0" for q in quarter_cols))
        .selectExpr(
            "accountno",
            *(f"{q} / ({' + '.join(quarter_cols)}) AS share_{q}" for q in quarter_cols),
        )
    )


def segment_accounts(
    account_usage: DataFrame, warehouse: Warehouse, num_segments: int = 5
) -> DataFrame:
    """Assign each account a ``segment_no`` using k-means, and store the centroids and cluster sizes.

    K-means can converge to a poor local optimum, so it is run with several seeds and the model
    with the lowest training cost is used.
    """
    shares = materialize(compute_seasonal_shares(account_usage))
    profiles_differ_sql = " OR ".join(
        f"min({share}) < max({share})" for share in SHARE_COLUMNS
    )
    if shares.selectExpr(profiles_differ_sql).first()[0]:
        features = shares.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        make_kmeans = partial(
            KMeans, k=num_segments, tol=1e-3, predictionCol="segment_no"
        )
        estimators = [make_kmeans(seed=seed) for seed in SEEDS]
        models = run_concurrently(
            warehouse.spark,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segmented = best_model.transform(features).drop("features")
    else:
        segmented = shares.withColumn("segment_no", lit(0))
    centroids = segmented.groupBy("segment_no").agg(
        expr("count(*) AS accounts"),
        *(avg(share).alias(share) for share in SHARE_COLUMNS),
    )
    warehouse.table(SEGMENTS).overwrite(centroids)
    return segmented
