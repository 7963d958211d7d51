"""Load the ``usage_data`` table: one bill per account and billing date, with its billed demand."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from meterflow.execution import (
    materialize,
    run_with_prefetch,
    run_concurrently,
    scratch_scope,
)
from meterflow.functions.times import time_literal
from meterflow.operators.merge import first_per_key, update_matched
from meterflow.plans.billing.extract import (
    BILL_COLUMNS,
    BILL_KEY,
    HISTORY_START,
    daily_demand,
    extract_bills,
    extract_demand,
)
from meterflow.plans.billing.source import BillingSource
from meterflow.sources.warehouse import TableSpec, Warehouse

# Lookback windows for the nightly and monthly runs.
NIGHTLY_LOOKBACK_DAYS = 3
MONTHLY_LOOKBACK_DAYS = 32
# Maximum number of backlog runs that can share one source read.
MAX_CONCURRENT_READS = 4

USAGE_COLUMNS = [*BILL_COLUMNS, "billing_year", "billing_month", "billed_demand"]
DEMAND_KEY = ["account_number", "reading_date"]

# Deduplication keeps the earliest bill per account and day. The other columns only break ties.
BILL_PRECEDENCE = [
    "billed_at",
    "reading_date",
    "billed_usage",
    "billed_reading",
    "billing_cycle",
    "billing_days",
    "billed_amount",
]

USAGE_DATA = TableSpec(
    "usage_data",
    """account_number bigint, billing_date date, reading_date date, billed_amount decimal(18,2),
    billed_usage bigint, billed_reading decimal(18,3), billing_cycle int, billing_days int,
    billing_year int, billing_month int, billed_demand decimal(18,3), loaded_on date""",
    partition_by=("billing_year", "billing_month"),
)
BILL_QUARANTINE = TableSpec(
    "bill_quarantine",
    """account_number bigint, billing_date date, billed_at timestamp_ntz,
    billed_amount decimal(18,2), billed_usage bigint, billed_reading decimal(18,3),
    billing_cycle int, reason string""",
)


@dataclass(frozen=True)
class BillingRun:
    """Configuration for one billing sync run.

    A run includes bills posted before the start of ``day`` and billed within ``lookback_days``.
    A fixed ``start`` overrides the lookback window. Without ``day``, there is no posting cutoff.
    ``bills`` and ``demand`` enable the two load phases.
    """

    day: date | None = None
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS
    start: date | None = None
    bills: bool = True
    demand: bool = True

    def __post_init__(self) -> None:
        if self.day is None and self.start is None:
            raise ValueError("A billing run needs a day or a fixed start.")
        if not (self.bills or self.demand):
            raise ValueError("A billing run needs at least one phase.")

    @property
    def since(self) -> date:
        return self.start or self.day - timedelta(days=self.lookback_days)

    def sees_bill(self) -> Column:
        return col("posted_at") < time_literal(self.day) if self.day else lit(True)

    def reaches_bill(self, billed_at_col: str) -> Column:
        return self.sees_bill() & (col(billed_at_col) >= time_literal(self.since))


_RowsByRun = dict[BillingRun, DataFrame]


def find_rejected_bills(bills: DataFrame) -> DataFrame:
    """Return the extracted bills that cannot be loaded, with a rejection ``reason``."""
    return bills.filter("reading_date IS NULL").withColumn(
        "reason", lit("missing_reading_date")
    )


def deduplicate_bills(
    bills: DataFrame, precedence: Sequence[str] = BILL_PRECEDENCE
) -> DataFrame:
    """Return one valid bill per account and day, as a ``usage_data`` row with null demand."""
    return first_per_key(
        bills.filter("reading_date IS NOT NULL"), BILL_KEY, precedence
    ).selectExpr(
        "*",
        "year(billing_date) AS billing_year",
        "month(billing_date) AS billing_month",
        "CAST(NULL AS decimal(18,3)) AS billed_demand",
    )


def with_demand(bills: DataFrame, demand_per_day: DataFrame) -> DataFrame:
    """Overwrite demand on all bills matching on account and reading date, even with a null."""
    updates = demand_per_day.selectExpr(*DEMAND_KEY, "demand AS billed_demand")
    return update_matched(bills, updates, DEMAND_KEY)


def build_usage_rows(source: BillingSource, start: date = HISTORY_START) -> DataFrame:
    """Build the rows a full load would write, for reports that query the source directly."""
    demand = daily_demand(extract_demand(source.account_usage, start))
    return with_demand(
        deduplicate_bills(extract_bills(source, start)), demand
    ).selectExpr(*USAGE_COLUMNS)


def quarantine_bills(warehouse: Warehouse, bills: DataFrame) -> None:
    """Append rejected bills to the quarantine table, skipping those already recorded."""
    key_cols = [
        "account_number",
        "billed_at",
        "billed_usage",
        "billed_reading",
        "billing_cycle",
    ]
    warehouse.table(BILL_QUARANTINE).append_absent(
        find_rejected_bills(bills), key_cols, "billed_at"
    )


def sync_billing(
    source: BillingSource, warehouse: Warehouse, *runs: BillingRun
) -> None:
    """Merge runs into ``usage_data`` in order: insert new bills, then update billed demand.

    Handles full loads, nightly and monthly syncs, and demand backfills. Existing bills are never
    replaced. Each run receives only its own subset of the source and is written in one step, so
    an interrupted run can safely be retried. Extraction does not depend on the warehouse, so
    lookback runs in a backlog share source reads, and later runs are prefetched while earlier
    ones are written.
    """

    def extract_batch(batch: Sequence[BillingRun]) -> list[_RowsByRun]:
        return run_concurrently(
            warehouse.spark,
            partial(_extract_bills_by_run, source, [run for run in batch if run.bills]),
            partial(
                _extract_demand_by_run, source, [run for run in batch if run.demand]
            ),
        )

    def write_batch(batch: Sequence[BillingRun], extracted: list[_RowsByRun]) -> None:
        bills, demand = extracted
        for run in batch:
            writes = [
                partial(_merge_run, warehouse, run, bills.get(run), demand.get(run))
            ]
            if run.bills:
                writes.append(partial(quarantine_bills, warehouse, bills[run]))
            run_concurrently(warehouse.spark, *writes)

    with scratch_scope():
        run_with_prefetch(
            warehouse.spark, _group_lookback_runs(runs), extract_batch, write_batch
        )


def _group_lookback_runs(runs: Sequence[BillingRun]) -> list[list[BillingRun]]:
    """Batch consecutive lookback runs. Fixed-start runs may span years, so each runs alone."""
    batches = []
    for run in runs:
        can_extend = (
            batches
            and batches[-1][0].start is None
            and len(batches[-1]) < MAX_CONCURRENT_READS
        )
        if can_extend and run.start is None:
            batches[-1].append(run)
        else:
            batches.append([run])
    return batches


def _extract_bills_by_run(
    source: BillingSource, runs: Sequence[BillingRun]
) -> _RowsByRun:
    """Return each run's bills, using a single extract that covers all the runs."""
    if not runs:
        return {}
    start = min(run.since for run in runs)
    posted_source = source.with_bills(reduce(or_, (run.sees_bill() for run in runs)))
    if len(runs) == 1:
        return {runs[0]: materialize(extract_bills(posted_source.since(start), start))}
    batch_source = posted_source.since(
        start, reduce(or_, (run.reaches_bill("dts") for run in runs))
    )
    # A row can aggregate bills posted on different days, so totals are computed per run.
    run_indices = [when(run.reaches_bill("billed_at"), i) for i, run in enumerate(runs)]
    run_no = explode(array_compact(array(*run_indices)))
    bills = materialize(extract_bills(batch_source, start, apart_by={"run_no": run_no}))
    return {
        run: bills.filter(f"run_no = {i}").drop("run_no") for i, run in enumerate(runs)
    }


def _extract_demand_by_run(
    source: BillingSource, runs: Sequence[BillingRun]
) -> _RowsByRun:
    """Return each run's daily demand, using a single scan of the usage rows."""
    if not runs:
        return {}
    demand = daily_demand(
        extract_demand(source.account_usage, min(run.since for run in runs))
    )
    if len(runs) > 1:
        demand = materialize(demand.drop("reading_time"))
    return {run: demand.filter(f"reading_date >= DATE '{run.since}'") for run in runs}


def _merge_run(
    warehouse: Warehouse,
    run: BillingRun,
    bills: DataFrame | None,
    demand: DataFrame | None,
) -> None:
    """Overwrite the monthly partitions whose demand may change and append to the others."""
    table = warehouse.table(USAGE_DATA)
    existing = table.read()
    reading_filter = f"reading_date >= DATE '{run.since}'"
    affected_partitions = (
        table.partitions_of(existing.filter(reading_filter)) if run.demand else []
    )
    rows = table.read(affected_partitions)
    if run.bills:
        existing_in_window = existing.filter(
            f"billing_year * 100 + billing_month >= {run.since:%Y%m}"
            f" AND billing_date >= DATE '{run.since}'"
        )
        new_bills = (
            deduplicate_bills(bills)
            .join(existing_in_window, BILL_KEY, "left_anti")
            .drop("billed_at")
        )
        rows = rows.unionByName(
            new_bills.withColumn("loaded_on", lit(run.day).cast("date"))
        )
    if run.demand:
        rows = with_demand(rows, demand)
    table.replace_partitions(rows, affected_partitions)


def restate_month(
    source: BillingSource,
    warehouse: Warehouse,
    year: int,
    month: int,
    history_start: date = HISTORY_START,
) -> None:
    """Overwrite a billing month in one step with the rows a full load would now produce."""
    first_day = date(year, month, 1)
    next_month = (first_day + timedelta(days=31)).replace(day=1)
    in_month = (col("dts") >= time_literal(first_day)) & (
        col("dts") < time_literal(next_month)
    )
    bills = materialize(
        extract_bills(source.with_bills(in_month).narrowed(), history_start)
    )
    demand = daily_demand(extract_demand(source.account_usage, history_start))
    rows = with_demand(deduplicate_bills(bills), demand).selectExpr(
        "*", "date(NULL) AS loaded_on"
    )
    run_concurrently(
        warehouse.spark,
        partial(quarantine_bills, warehouse, bills),
        partial(warehouse.table(USAGE_DATA).replace_partitions, rows, [(year, month)]),
    )


def check_keys_exist(existing: DataFrame, bills: DataFrame) -> DataFrame:
    """Report whether each valid bill's key is already in ``existing``, without writing."""
    incoming = bills.filter("reading_date IS NOT NULL").groupBy(BILL_KEY).count()
    existing_keys = existing.selectExpr(
        *BILL_KEY, "true AS found", "billed_amount AS stored_amount"
    )
    return incoming.join(existing_keys, BILL_KEY, "left").selectExpr(
        *BILL_KEY,
        "count AS incoming_rows",
        "found IS NOT NULL AS is_stored",
        "stored_amount",
    )
