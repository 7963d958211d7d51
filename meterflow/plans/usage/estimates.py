"""Approximate usage statistics based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit

from meterflow.execution import materialize
from meterflow.functions.times import month_start
from meterflow.operators.merge import upsert
from meterflow.operators.sequences import with_sums_before
from meterflow.plans.billing.extract import IS_BILLED
from meterflow.plans.usage.energy import filter_billed_energy
from meterflow.sources.warehouse import TableSpec, Warehouse

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# 2**16 HyperLogLog registers: at most 64 KB per month, with a standard error of 0.4%.
SKETCH_BITS = 16

ACCOUNT_SKETCHES = TableSpec(
    "billed_account_sketches", "usage_month date, row_count bigint, accounts binary"
)


def estimate_usage_percentiles(account_usage: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of billed energy per rate code and month."""
    percentiles_expr = (
        f"approx_percentile(usage_qty, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        filter_billed_energy(account_usage, "rate_code", "reading_date")
        .groupBy("rate_code", month_start("reading_date").alias("usage_month"))
        .agg(expr("count(*) AS row_count"), expr(f"{percentiles_expr} AS p"))
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def store_account_sketches(account_usage: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a mergeable HyperLogLog sketch of each month's billed accounts.

    ``account_usage`` must contain complete months. Sketches for other months are preserved.
    """
    table = warehouse.table(ACCOUNT_SKETCHES)
    sketches = (
        account_usage.filter(
            f"{IS_BILLED} AND accountno IS NOT NULL AND reading_date IS NOT NULL"
        )
        .groupBy(month_start("reading_date").alias("usage_month"))
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg("accountno", SKETCH_BITS).alias("accounts"),
        )
    )
    table.overwrite(upsert(table.read(), sketches, ["usage_month"]))


def estimate_billed_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct billed accounts per month, per year and overall from monthly sketches."""
    period_labels = "array(date_format(usage_month, 'yyyy-MM'), date_format(usage_month, 'yyyy'), 'all')"
    return (
        sketches.selectExpr("*", f"explode({period_labels}) AS period_label")
        .groupBy("period_label")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(accounts)) AS accounts"),
        )
    )


def draw_stratified_sample(
    account_usage: DataFrame, one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Sample exactly one in ``one_in`` accounts per rate code, rounded up, with sample weights.

    The accounts with the lowest seeded hashes are selected, so the sample is deterministic. The
    hash's leading bits split a large stratum into chunks that are ranked in parallel.
    """
    accounts = materialize(
        filter_billed_energy(account_usage, "accountno", "rate_code")
        .groupBy("accountno")
        .agg(expr("min(rate_code) AS stratum"), expr("sum(usage_qty) AS kwh"))
    ).selectExpr("*", f"xxhash64({seed}, accountno) AS lot")
    ranked = with_sums_before(
        accounts,
        ["stratum"],
        expr("lot >> 52"),
        ["lot", "accountno"],
        {"accounts": lit(1)},
    )
    sample_size = f"((accounts_overall + {one_in - 1}) DIV {one_in})"
    return ranked.filter(f"accounts_before < {sample_size}").selectExpr(
        "accountno",
        "stratum",
        "kwh",
        "accounts_overall AS stratum_size",
        f"accounts_overall / {sample_size} AS sample_weight",
    )
