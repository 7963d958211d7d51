"""Monitors the reading and bill streams and reports readings that are not billed on time.

Bills arrive in posting order, and either stream may run ahead of the other. A reading stays pending
until the bill watermark passes its due time. Readings may arrive late, and both streams may contain
duplicates.

All state is stored in tables. A stream-stream join would pair every reading of an invoice with each
of its bills in one state partition, and could not emit the final readings when the streams end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import materialize
from meterflow.operators.joins import get_column_bounds
from meterflow.plans.billing.extract import IS_BILLED
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.warehouse import StoredTable, TableSpec, Warehouse
from meterflow.streaming.inbox import (
    TablesOrLoader,
    resolve_tables,
    read_inbox,
    start_job,
)

GRACE_DAYS = 7

OVERDUE_READINGS = TableSpec(
    "overdue_readings",
    """reading_id bigint, meterno string, invoiceno bigint, reading_date timestamp_ntz,
    due_at timestamp_ntz""",
)
PENDING_READINGS = TableSpec("overdue_waiting", OVERDUE_READINGS.schema)
SEEN_READINGS = TableSpec(
    "overdue_seen",
    "reading_id bigint, reading_date timestamp_ntz",
    month_of="reading_date",
)
# The grace period is at least a day, so if any of an invoice's postings on a given day falls within
# it, that day's first or last posting does too. Only those two are stored and compared.
POSTINGS = TableSpec(
    "overdue_postings",
    "billed_invoice bigint, first_posted timestamp_ntz, last_posted timestamp_ntz, day date",
    month_of="day",
)


def start_overdue_watch(
    reading_inbox: str,
    bill_inbox: str,
    invoice_master: TablesOrLoader[DataFrame],
    warehouse: Warehouse,
    grace_days: int = GRACE_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Store readings flagged as billed that have no bill posted within ``grace_days`` (>= 1)."""
    if grace_days < 1:
        raise ValueError("The grace period must be at least one day.")
    pending, seen, postings = map(
        warehouse.table, (PENDING_READINGS, SEEN_READINGS, POSTINGS)
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        bills = events.filter("posted_at IS NOT NULL").select("bill_key", "posted_at")
        postings.append(
            _aggregate_daily_postings(bills, resolve_tables(invoice_master)), batch_id
        )
        _, bill_watermark = get_column_bounds(
            postings.read(postings.months()[-1:]), "last_posted"
        )
        batch_readings = events.filter("reading_id IS NOT NULL").drop(*bills.columns)
        new_readings = seen.unseen(
            batch_readings, ["reading_id"], "reading_date"
        ).distinct()
        unbilled = materialize(
            _find_unbilled_readings(new_readings.unionByName(pending.read()), postings)
        )
        is_overdue = (col("due_at") < bill_watermark).eqNullSafe(True)
        # Mark readings as seen last, so a batch retried before then produces the same result.
        _record_overdue(unbilled.filter(is_overdue), warehouse)
        pending.overwrite(unbilled.filter(~is_overdue), batch_id)
        seen.append(new_readings, batch_id)

    readings = (
        read_inbox(warehouse.spark, reading_inbox, SCHEMAS["meter_reading"])
        .filter(f"{IS_BILLED} AND reading_date IS NOT NULL")
        .selectExpr("reading_id", "meterno", "bill_id AS invoiceno", "reading_date")
        .withColumn("due_at", col("reading_date") + lit(timedelta(days=grace_days)))
    )
    bills = read_inbox(warehouse.spark, bill_inbox, SCHEMAS["billing_summary"])
    posted_bills = bills.selectExpr("bill_id AS bill_key", "posted_at")
    events = readings.unionByName(posted_bills, allowMissingColumns=True)
    return start_job("overdue_watch", events, process_batch, warehouse, every)


def _aggregate_daily_postings(bills: DataFrame, invoice_master: DataFrame) -> DataFrame:
    """Return the first and last posting time per invoice and day.

    A bill without invoice lines matches no reading, but still advances the bill watermark.
    """
    in_key_range = col("bill_key").between(*get_column_bounds(bills, "bill_key"))
    invoices = invoice_master.filter(in_key_range).selectExpr(
        "bill_key", "invoiceno AS billed_invoice"
    )
    return (
        bills.join(invoices.distinct(), "bill_key", "left")
        .groupBy("billed_invoice", to_date("posted_at").alias("day"))
        .agg(
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
    )


def _find_unbilled_readings(readings: DataFrame, postings: StoredTable) -> DataFrame:
    days = readings.selectExpr(
        "explode(array(to_date(reading_date), to_date(due_at))) AS day"
    )
    join_condition = """invoiceno = billed_invoice AND (first_posted BETWEEN reading_date AND due_at
                                                 OR last_posted BETWEEN reading_date AND due_at)"""
    postings_in_range = postings.read_between("day", *get_column_bounds(days, "day"))
    return readings.join(postings_in_range, expr(join_condition), "left_anti")


def _record_overdue(readings: DataFrame, warehouse: Warehouse) -> None:
    warehouse.table(OVERDUE_READINGS).append_absent(
        readings, ["reading_id"], "reading_date"
    )


def flush_pending_readings(warehouse: Warehouse) -> None:
    """Record all pending readings as overdue. Call this when no more bills will arrive."""
    _record_overdue(warehouse.table(PENDING_READINGS).read(), warehouse)
