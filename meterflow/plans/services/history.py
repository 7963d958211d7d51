"""Builds the account change feed and SCD Type 2 history from successive exports.

Accounts are first deduplicated to one row per export, so every window partition is bounded by the
number of export dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lead,
    lit,
    struct,
    when,
)

from meterflow.operators.merge import last_per_key
from meterflow.sources.warehouse import TableSpec, Warehouse

TRACKED_FIELDS = [
    "meterno",
    "customer_name",
    "phone",
    "acct_status",
    "service_type",
    "rate_code",
]
STATE_FIELDS = ["location_id", "meterno", "acct_status", "rate_code"]

ACCOUNT_HISTORY = TableSpec(
    "account_history",
    """accountno bigint, valid_from date, valid_to date, location_id bigint, meterno string,
    acct_status string, rate_code string""",
)


def get_export_dates(exports: DataFrame) -> Column:
    """Return the distinct export dates as an array literal in ascending order."""
    export_dates = sorted(
        day for (day,) in exports.select("export_date").distinct().collect()
    )
    return lit(export_dates).cast("array<date>")


def get_account_versions(exports: DataFrame) -> DataFrame:
    """Return the last row per account and export, with null strings replaced by ``''``."""
    valid_rows = exports.filter("accountno IS NOT NULL")
    return last_per_key(valid_rows, ["accountno", "export_date"], ["row_no"]).fillna("")


def _get_adjacent_states(exports: DataFrame, fields: list[str]) -> DataFrame:
    """Return each account's ``state`` per export, with its states in the previous and next exports.

    ``before`` and ``after`` are null if the account is missing from the adjacent export.
    """
    export_dates = get_export_dates(exports)
    export_no = array_position(export_dates, col("export_date")).cast("int")
    account_window = Window.partitionBy("accountno").orderBy("export_no")

    def get_adjacent_state(offset: int) -> Column:
        is_adjacent = (
            lead("export_no", offset).over(account_window) == col("export_no") + offset
        )
        return when(is_adjacent, lead("state", offset).over(account_window))

    return (
        get_account_versions(exports)
        .select(
            "accountno",
            "export_date",
            export_no.alias("export_no"),
            get(export_dates, export_no).alias("next_export"),
            struct(*fields).alias("state"),
        )
        .withColumns({"before": get_adjacent_state(-1), "after": get_adjacent_state(1)})
    )


def build_change_feed(exports: DataFrame) -> DataFrame:
    """Return account additions, removals and field changes for each export after the first."""

    def build_event_expr(
        condition: str, date_col: str, field: str, kind: str, old="NULL", new="NULL"
    ) -> str:
        return f"""IF({condition}, struct({date_col} AS export_date, accountno, '{field}' AS field_name,
            '{kind}' AS change_kind,
            string({old}) AS old_value, string({new}) AS new_value), NULL)"""

    event_exprs = [
        build_event_expr(
            "before IS NULL AND export_no > 1", "export_date", "*", "added"
        ),
        build_event_expr(
            "after IS NULL AND next_export IS NOT NULL", "next_export", "*", "removed"
        ),
    ]
    for field_name in TRACKED_FIELDS:
        old, new = f"before.{field_name}", f"state.{field_name}"
        event_exprs.append(
            build_event_expr(
                f"{old} <> {new}", "export_date", field_name, "changed", old, new
            )
        )
    candidates = _get_adjacent_states(exports, TRACKED_FIELDS).selectExpr(
        f"inline(array({', '.join(event_exprs)}))"
    )
    return candidates.filter("change_kind IS NOT NULL")


def build_validity_periods(exports: DataFrame) -> DataFrame:
    """Return one validity period per account and run of consecutive exports with the same state."""
    account_window = Window.partitionBy("accountno").orderBy("export_no")
    period_start = expr("IF(before <=> state, NULL, export_date)")
    return (
        _get_adjacent_states(exports, STATE_FIELDS)
        .withColumn("valid_from", F.max(period_start).over(account_window))
        .filter("NOT after <=> state")
        .selectExpr("accountno", "valid_from", "next_export AS valid_to", "state.*")
    )


def rebuild_history(exports: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the account history table with the history built from the given exports."""
    warehouse.table(ACCOUNT_HISTORY).overwrite(build_validity_periods(exports))
