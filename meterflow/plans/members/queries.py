"""Member exports and reports, run on a folder of source tables.

Exports write to ``path`` (a scratch folder by default) and return the rows they wrote.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterflow.execution import create_scratch_folder
from meterflow.operators.sequences import with_global_rank
from meterflow.plans.members import credits, identity, mailing, meetings
from meterflow.sources.tables import read_table, read_tables


def _read_addressees(spark: SparkSession, folder: str) -> DataFrame:
    return mailing.get_addressees(
        *read_tables(spark, folder, "account_master", "code_lists")
    )


def mailing_list_export(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Export the primary contacts of active accounts as CSV sorted by name."""
    exported = mailing.export_mailing_list(
        _read_addressees(spark, folder),
        read_table(spark, folder, "service_meters"),
        path or f"{create_scratch_folder(spark, 'export')}/mailing_list",
    )
    ranked = with_global_rank(exported, mailing.NAME_ORDER, "name_rank")
    return ranked.select(*mailing.CSV_HEADERS, "name_rank", "csv_line")


def mailing_households(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mailing list deduplicated to one row per address."""
    meters = read_table(spark, folder, "service_meters")
    return mailing.group_by_household(_read_addressees(spark, folder), meters)


def meeting_registration_dump(
    spark: SparkSession, folder: str, year: int = 2016, path: str | None = None
) -> DataFrame:
    """Export one year's meeting registrations as text lines, and return them ranked by time."""
    lines = meetings.export_registrations(
        read_table(spark, folder, "member_annual_meeting"),
        year,
        path or f"{create_scratch_folder(spark, 'export')}/registrations",
    )
    ranked = with_global_rank(lines, ["registered_at"], "time_rank")
    return ranked.select("memberno", "registered_at", "time_rank", "line")


def meeting_turnout(spark: SparkSession, folder: str) -> DataFrame:
    """Return turnout per annual meeting, with first-time, returning and unknown member counts."""
    return meetings.turnout(
        *read_tables(spark, folder, "member_annual_meeting", "account_master")
    )


def customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into customers, linking them transitively by member number or phone."""
    return identity.group_linked_accounts(
        *read_tables(spark, folder, "account_master", "service_export")
    )


def contact_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs of different members whose primary contacts are likely duplicates."""
    contacts = mailing.get_contacts_by_role(
        *read_tables(spark, folder, "account_master", "code_lists")
    )
    return identity.find_fuzzy_duplicates(contacts)


def capital_credit_allocation(
    spark: SparkSession, folder: str, margin_percent: Decimal | int = 4
) -> DataFrame:
    """Allocate each year's margin to members, exact to the cent, with a running balance."""
    tables = read_tables(
        spark, folder, "billing_summary", "invoice_master", "account_master"
    )
    return credits.allocate_margins(credits.compute_patronage(*tables), margin_percent)
