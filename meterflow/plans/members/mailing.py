"""Mailing list of active accounts: per meter for CSV export and per household for postal mail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, substring, upper

from meterflow.execution import materialize
from meterflow.functions.text import (
    csv_line,
    format_zip,
    join_fields,
    replace_whitespace,
    strip,
)
from meterflow.operators.joins import broadcast_if_small, lookup_join
from meterflow.sources.tables import get_code_list
from meterflow.sources.text_files import write_sorted_lines

# Billing system status, role and account attribute names used to select and address recipients.
ACTIVE_STATUSES = ("Active", "Active Not Billed", "Not Final")
PRIMARY_ROLE = "Primary Contact"
ATTENTION_ATTRIBUTE = "Account Attention Line"

# Maps each exported column to its CSV header.
CSV_HEADERS = {
    "accountno": "Accountno",
    "last_name": "Last Name",
    "first_name": "First Name",
    "middle_name": "Middle Name",
    "attn": "Attn",
    "address": "Address",
    "city": "City",
    "state": "State",
    "zip_code": "Zip Code",
    "rate_code": "Rate Code",
    "attention": "Attention",
}
NAME_ORDER = ["entered_last_name", "entered_first_name", "entered_middle_name"]


def _filter_by_code(
    df: DataFrame, code_lists: DataFrame, list_name: str, descriptions: Sequence[str]
) -> DataFrame:
    id_col = f"{list_name}_id"
    codes = get_code_list(code_lists, list_name).filter(
        col("description").isin(*descriptions)
    )
    return df.join(
        broadcast_if_small(codes.selectExpr(f"code AS {id_col}")), id_col, "left_semi"
    )


def get_contacts_by_role(
    accounts: DataFrame, code_lists: DataFrame, role: str = PRIMARY_ROLE
) -> DataFrame:
    """Explode accounts to one row per contact with the given role, keeping the account columns."""
    contacts = accounts.selectExpr("*", "inline(contacts)")
    return _filter_by_code(contacts, code_lists, "contact_code", [role])


def get_addressees(
    accounts: DataFrame,
    code_lists: DataFrame,
    statuses: Sequence[str] = ACTIVE_STATUSES,
    role: str = PRIMARY_ROLE,
) -> DataFrame:
    """Return untrimmed mailing contacts with ``address``, ``zip_code`` and ``attention`` added."""
    attention_lines = F.filter(
        "attrs", lambda attr: attr["attr_name"] == ATTENTION_ATTRIBUTE
    )
    active_accounts = _filter_by_code(accounts, code_lists, "account_status", statuses)
    return get_contacts_by_role(active_accounts, code_lists, role).withColumns(
        {
            "address": join_fields(
                " ", "street_no", "street_name", "street_type", "unit"
            ),
            "zip_code": format_zip("zip"),
            "attention": array_max(attention_lines["attr_value"]),
        }
    )


def mailing_list(contacts: DataFrame, service_meters: DataFrame) -> DataFrame:
    """Return one trimmed row per addressee and meter at their location, with a ``csv_line``.

    The untrimmed names are preserved in the ``NAME_ORDER`` columns for use as sort keys.
    """
    rates = service_meters.select("location_id", "rate_code")
    untrimmed = contacts.join(rates, "location_id", "left").select(*CSV_HEADERS)
    trimmed = untrimmed.withColumns(
        {
            **{
                name: strip(name)
                for name, dtype in untrimmed.dtypes
                if dtype == "string"
            },
            **{key: col(key.removeprefix("entered_")) for key in NAME_ORDER},
        }
    )
    return trimmed.withColumn("csv_line", csv_line(untrimmed.schema))


def export_mailing_list(
    contacts: DataFrame, service_meters: DataFrame, path: str
) -> DataFrame:
    """Write the mailing list to a new folder as CSV sorted by name, and return its rows."""
    mailing_rows = materialize(mailing_list(contacts, service_meters))
    write_sorted_lines(
        mailing_rows.withColumnRenamed("csv_line", "line"),
        path,
        [*NAME_ORDER, "accountno"],
        header=",".join(f'"{header}"' for header in CSV_HEADERS.values()),
        line_end="\r\n",
    )
    return mailing_rows


def group_by_household(contacts: DataFrame, service_meters: DataFrame) -> DataFrame:
    """Aggregate the mailing list to one row per address, normalizing case and whitespace.

    Meters are counted per location before the join to avoid fan-out at locations with many meters.
    """
    meter_counts = (
        service_meters.filter("location_id IS NOT NULL").groupBy("location_id").count()
    )
    return (
        lookup_join(contacts, meter_counts, ["location_id"])
        .groupBy(
            replace_whitespace(upper(strip("address")), " ").alias("address_key"),
            substring(strip("zip_code"), 1, 5).alias("zip5"),
            "accountno",
        )
        .agg(
            expr("sum(coalesce(count, 1)) AS rows"),
            F.min(strip("last_name")).alias("name"),
        )
        .filter("address_key <> '' AND zip5 <> ''")
        .groupBy("address_key", "zip5")
        .agg(
            expr("sum(rows) AS list_rows"),
            expr("count(*) AS accounts"),
            expr("min(accountno) AS lead_accountno"),
            expr("min_by(name, accountno) AS addressee"),
        )
    )
