"""Declared schemas and readers for the source tables. Types are never inferred from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, LongType, StructType

SCHEMAS = {
    "billing_summary": "bill_id bigint, dts timestamp_ntz, cycle_no int, posted_at timestamp_ntz",
    "invoice_master": "invoiceno bigint, bill_key bigint, accountno bigint, amount decimal(18,2)",
    "meters_to_bill": """
        accountno bigint, meterno string, frommeterreadingid bigint, tometerreadingid bigint,
        billed string""",
    "meter_reading": """
        reading_id bigint, bill_id bigint, meterno string, reading_date timestamp_ntz,
        rate_code string, billed string,
        details array<struct<
            rate_item_type_id string, reading_value decimal(18,3), usages array<decimal(18,3)>>>""",
    "account_usage": """
        reading_id bigint, accountno bigint, rate_code string, usage_type string, type_name string,
        reading_date timestamp_ntz, billed string, usage_qty decimal(18,3)""",
    "code_lists": """
        code string, list_name string, description string, parent_code string, sort_no int,
        served bigint, station string""",
    "account_master": """
        accountno bigint, memberno bigint, location_id bigint, account_status_id string,
        station string,
        contacts array<struct<
            contact_code_id string, last_name string, first_name string, middle_name string,
            attn string, street_no string, street_name string, street_type string, unit string,
            city string, state string, zip string>>,
        attrs array<struct<attr_name string, attr_value string>>""",
    "service_meters": """
        row_no bigint, meterno string, location_id bigint, rate_code string, meter_book string,
        book_sequence string""",
    "service_export": """
        row_no bigint, export_date date, accountno bigint, location_id bigint, mapno string,
        loctype_id string, line_and_pole string, meterno string, phase string,
        disconnect_date string, reading_date string, customer_name string, phone string,
        phone_ext string, acct_status string, carrier_code string, service_type string,
        rate_code string, street_no string, unit string, street_name string, street_type string,
        city string, state string, zip string, zip_4 string""",
    "member_annual_meeting": "memberno bigint, dts timestamp_ntz, meetingyear int",
    "weather_lines": """
        fetch_id bigint, line_no int, station string, page_date date, fetched_at timestamp_ntz,
        line string""",
    "landed_files": """
        file_id bigint, feed string, origin string, file_name string, modified_at timestamp_ntz,
        body string""",
    "meter_inspections": """
        inspection_id bigint, meterno string, inspected_at timestamp_ntz, finding string""",
}


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(null_exprs).limit(0)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the named table's declared schema, filling missing columns with nulls.

    Decimal ID columns are also kept in their source type, because a filter on the cast value
    would not be pushed down. Use :func:`get_source_id_column` to get the uncast column's name.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns, source_id_columns = [], []
    for field in StructType.fromDDL(SCHEMAS[name]):
        column = col(field.name) if field.name in source_types else lit(None)
        columns.append(column.cast(field.dataType).alias(field.name))
        if field.dataType == LongType() and isinstance(
            source_types.get(field.name), DecimalType
        ):
            source_id_columns.append(column.alias(f"{field.name}_as_stored"))
    return df.select(*columns, *source_id_columns)


def get_source_id_column(df: DataFrame, column: str) -> str:
    """Return the name of the column that holds the given ID in its source type."""
    return f"{column}_as_stored" if f"{column}_as_stored" in df.columns else column


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_feed(spark: SparkSession, folder: str, *feeds: str) -> DataFrame:
    """Read the landed files that belong to the given feeds."""
    return read_table(spark, folder, "landed_files").filter(col("feed").isin(*feeds))


def get_code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """Return the named lookup list from the shared ``code_lists`` table."""
    return code_lists.filter(col("list_name") == name)
