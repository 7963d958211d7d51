"""Exact reports on billed energy: exceptions, trends, rankings and rate design."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    to_date,
    year,
)

from meterflow.execution import materialize
from meterflow.functions.times import month_number, month_start
from meterflow.operators.merge import top_per_key
from meterflow.operators.sequences import collapse_runs, range_chunks, with_sums_before
from meterflow.plans.services.history import get_account_versions, get_export_dates
from meterflow.plans.usage.energy import filter_billed_energy, aggregate_monthly_energy

BLOCK_KWH = 250
_BLOCKS_PER_CHUNK = 10_000


def _month_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-account window between two inclusive offsets from the current row's month."""
    account_window = Window.partitionBy("accountno").orderBy("month_no")
    return account_window.rangeBetween(start_offset, end_offset)


def _get_indexed_monthly_energy(account_usage: DataFrame) -> DataFrame:
    return aggregate_monthly_energy(account_usage).withColumn(
        "month_no", month_number("usage_month")
    )


def find_high_usage(
    account_usage: DataFrame, factor: int = 3, min_history: int = 6
) -> DataFrame:
    """Find account-months with usage above ``factor`` times the median of the prior 12 months."""
    twice_median_sql = (
        "get(history, (size(history) - 1) DIV 2) + get(history, size(history) DIV 2)"
    )
    return (
        _get_indexed_monthly_energy(account_usage)
        .withColumn(
            "history",
            sort_array(collect_list("kwh").over(_month_range_window(-12, -1))),
        )
        .selectExpr(
            "*",
            "size(history) AS history_months",
            f"{twice_median_sql} AS twice_median",
        )
        .filter(f"history_months >= {min_history} AND twice_median > 0")
        .filter(f"2 * kwh > {factor} * twice_median")
        .selectExpr(
            "accountno",
            "usage_month",
            "kwh",
            "history_months",
            "double(twice_median) / 2 AS median_kwh",
        )
    )


def compare_year_over_year(account_usage: DataFrame) -> DataFrame:
    """Compare each account-month with the same month a year earlier and add trailing 12-month totals."""
    return (
        _get_indexed_monthly_energy(account_usage)
        .withColumns(
            {
                "prior_kwh": F.max("kwh").over(_month_range_window(-12, -12)),
                "trailing_kwh": F.sum("kwh")
                .over(_month_range_window(-11, 0))
                .cast("decimal(28,3)"),
                "trailing_months": count("kwh")
                .over(_month_range_window(-11, 0))
                .cast("int"),
            }
        )
        .selectExpr(
            "accountno",
            "usage_month",
            "kwh",
            "prior_kwh",
            "IF(prior_kwh > 0, double(kwh - prior_kwh) / double(prior_kwh), NULL) AS change_ratio",
            "trailing_kwh",
            "trailing_months",
        )
    )


def find_zero_usage_streaks(
    account_usage: DataFrame, meter_reading: DataFrame, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive billed readings with zero usage for each meter.

    Few meters have ``min_length`` zero-usage readings in total, so the rest are filtered out
    before the sort.
    """
    valid_readings = meter_reading.select(
        "reading_id", "meterno", "reading_date"
    ).dropna()
    usage_flags = materialize(
        filter_billed_energy(account_usage)
        .groupBy("reading_id")
        .agg(expr("sum(usage_qty) = 0 is_zero"))
    )
    zero_counts = (
        valid_readings.join(usage_flags.filter("is_zero"), "reading_id")
        .groupBy("meterno")
        .count()
    )
    candidate_meters = materialize(zero_counts.filter(f"count >= {min_length}"))
    readings = valid_readings.join(candidate_meters, "meterno", "left_semi").join(
        usage_flags, "reading_id"
    )
    streaks = collapse_runs(
        range_chunks(readings, ["meterno", "reading_date", "reading_id"]),
        ["meterno"],
        col("chunk"),
        ["reading_date", "reading_id", "is_zero"],
        lambda prev, curr: prev["is_zero"] == curr["is_zero"],
    )
    return streaks.filter(f"first.is_zero AND length >= {min_length}").selectExpr(
        "first.reading_id AS first_reading_id",
        "meterno",
        "first.reading_date AS first_read_at",
        "last.reading_date AS last_read_at",
        "length AS readings",
        "is_final AS is_open",
    )


def aggregate_by_service_status(
    account_usage: DataFrame, exports: DataFrame
) -> DataFrame:
    """Aggregate energy by month and account status, as of the latest export on or before each reading."""
    prior_export_dates = F.filter(
        get_export_dates(exports), lambda export_date: export_date <= col("day")
    )
    statuses = get_account_versions(exports).select(
        "accountno", "export_date", "acct_status"
    )
    listing_sql = """CASE WHEN export_date IS NULL THEN 'no_export'
                      WHEN acct_status IS NULL THEN 'absent' ELSE 'listed' END AS listing"""
    return (
        filter_billed_energy(account_usage, "accountno", "reading_date")
        .groupBy("accountno", to_date("reading_date").alias("day"))
        .agg(expr("sum(usage_qty) AS kwh"))
        .withColumn("export_date", array_max(prior_export_dates))
        .join(statuses, ["accountno", "export_date"], "left")
        .groupBy(
            month_start("day").alias("usage_month"),
            expr(listing_sql),
            expr("coalesce(acct_status, '') AS status"),
        )
        .agg(
            expr("count(DISTINCT accountno) AS accounts"),
            expr("CAST(sum(kwh) AS decimal(28,3)) AS kwh"),
        )
    )


def get_top_accounts(account_usage: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by usage per rate and year, with their share of the group total."""
    group_keys = ["rate_code", "usage_year"]
    account_totals = (
        filter_billed_energy(account_usage, "accountno", "rate_code", "reading_date")
        .groupBy("rate_code", year("reading_date").alias("usage_year"), "accountno")
        .agg(expr("sum(usage_qty) AS kwh"))
    )
    group_totals = account_totals.groupBy(group_keys).agg(expr("sum(kwh) AS total"))
    return (
        top_per_key(
            account_totals, group_keys, [desc("kwh"), "accountno"], top_n, "rank_no"
        )
        .join(group_totals, group_keys)
        .selectExpr(
            *group_keys,
            "rank_no",
            "accountno",
            "kwh",
            "IF(total > 0, double(kwh) / double(total), NULL) AS kwh_share",
        )
    )


def compute_block_frequency(
    account_usage: DataFrame, block_kwh: int = BLOCK_KWH
) -> DataFrame:
    """Compute the bill-frequency table: reading counts and energy per rate and usage block.

    ``consolidated_kwh`` is the energy that would be billed if every reading were capped at the
    block's upper bound. It is needed to price the block.
    """
    blocks = (
        filter_billed_energy(account_usage, "rate_code")
        .groupBy("rate_code", "reading_id")
        .agg(expr("sum(usage_qty) AS used"))
        .filter("used >= 0")
        .groupBy("rate_code", expr(f"used DIV {block_kwh} * {block_kwh} AS block_from"))
        .agg(
            expr("count(*) AS readings"),
            expr("CAST(sum(used) AS decimal(28,3)) AS kwh"),
        )
    )
    running_totals = with_sums_before(
        blocks,
        ["rate_code"],
        expr(f"block_from DIV {block_kwh * _BLOCKS_PER_CHUNK}"),
        ["block_from"],
        {"readings": col("readings"), "kwh": col("kwh")},
    )
    capped_kwh_sql = f"(block_from + {block_kwh}BD) * (readings_overall - readings_before - readings)"
    return running_totals.selectExpr(
        *blocks.columns,
        "readings_before + readings AS cumulative_readings",
        "CAST(kwh_before + kwh AS decimal(28,3)) AS cumulative_kwh",
        f"CAST(kwh_before + kwh + {capped_kwh_sql} AS decimal(28,3)) AS consolidated_kwh",
    )
