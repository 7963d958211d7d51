"""Readers for the billing system's native, fully normalised schema.

The source stores reading details, usages, account contacts, addresses and each code list in
separate tables. These functions map them to the schemas in :mod:`meterflow.sources.tables` for the
bill load and the mailing list. Child rows are joined rather than collected into lists, so a
reading has one row per usage and an account has one row per contact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterflow.operators.joins import lookup_join
from meterflow.sources.tables import conform_to_schema

TableReader = Callable[[str], DataFrame]

_CONTACT_FIELDS = """contact_code_id, last_name, first_name, middle_name, attn, street_no,
    street_name, street_type, unit, city, state, zip"""


def _to_code_list(
    df: DataFrame, list_name: str, description_expr: str, parent_code_expr: str = "NULL"
) -> DataFrame:
    codes = df.selectExpr(
        f"{list_name}_id AS code",
        f"'{list_name}' AS list_name",
        f"{description_expr} AS description",
        f"{parent_code_expr} AS parent_code",
    )
    return conform_to_schema(codes, "code_lists")


def read_billing_tables(read_table: TableReader) -> dict[str, DataFrame]:
    """Build the ``BillingSource`` arguments from the nine normalised billing tables.

    If ``billing_summary`` has no ``posted_at`` column, it defaults to the billing time (``dts``).
    """
    summary = read_table("billing_summary").withColumnRenamed("cycle", "cycle_no")
    if "posted_at" not in map(str.lower, summary.columns):
        summary = summary.withColumn("posted_at", col("dts"))
    usages = read_table("meter_reading_usage").selectExpr(
        "meter_reading_detail_id_to AS meter_reading_detail_id", "usage"
    )
    details = (
        read_table("meter_reading_detail")
        .select("meter_reading_detail_id", "reading_id", "rate_item_type_id", "value")
        .join(usages, "meter_reading_detail_id")
        .selectExpr(
            "reading_id",
            "array(struct(rate_item_type_id, value, array(usage))) details",
        )
    )
    item_types = _to_code_list(
        read_table("rate_item_types"), "rate_item_type", "type", "reading_class_id"
    )
    tables = {
        "billing_summary": summary,
        "invoice_master": read_table("invoice_master").withColumnRenamed(
            "key", "bill_key"
        ),
        "meter_reading": read_table("meter_reading").join(details, "reading_id"),
        "meters_to_bill": read_table("meters_to_bill"),
        "account_usage": read_table("account_usage").withColumnsRenamed(
            {"type": "usage_type", "usage": "usage_qty"}
        ),
        "code_lists": item_types.union(
            _to_code_list(read_table("reading_class"), "reading_class", "class_name")
        ),
    }
    return {name: conform_to_schema(df, name) for name, df in tables.items()}


def read_mailing_tables(
    read_table: TableReader, attribute_name: str
) -> dict[str, DataFrame]:
    """Read ``account_master``, ``code_lists`` and ``service_meters`` for the mailing list.

    Only the named account attribute is included. If it has multiple values, the maximum is used.
    """
    contacts = (
        read_table("account_contacts")
        .select("accountno", "contact_id", "address_id", "contact_code_id")
        .join(read_table("contacts"), "contact_id")
        .join(read_table("address"), "address_id")
        .selectExpr("accountno", f"array(struct({_CONTACT_FIELDS})) AS contacts")
    )
    attributes = (
        read_table("account_attributes")
        .filter(col("name") == attribute_name)
        .groupBy("accountno")
        .agg(expr("array(struct(max(name), max(value))) AS attrs"))
    )
    accounts = lookup_join(read_table("account_master"), attributes, ["accountno"])
    statuses = _to_code_list(
        read_table("account_status"), "account_status", "account_status_desc"
    )
    tables = {
        "account_master": accounts.join(contacts, "accountno"),
        "code_lists": statuses.union(
            _to_code_list(read_table("contact_codes"), "contact_code", "description")
        ),
        "service_meters": read_table("service_meters"),
    }
    return {name: conform_to_schema(df, name) for name, df in tables.items()}
