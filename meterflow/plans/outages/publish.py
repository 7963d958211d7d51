"""Store each poll's summary and publish it as XML for the outage map."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, transform

from meterflow.execution import materialize, run_concurrently, scratch_scope
from meterflow.functions.text import fill_template, escape_xml_attribute, xml_text
from meterflow.operators.joins import get_column_bounds
from meterflow.operators.merge import find_new_rows, last_per_key
from meterflow.plans.outages.polls import (
    FEED,
    POLL_COLUMNS,
    filter_accepted,
    validate_polls,
    filter_rejected,
    build_summary_rows,
    sum_over_counties,
)
from meterflow.sources.landing import landed_files
from meterflow.sources.text_files import write_lines_by
from meterflow.sources.warehouse import TableSpec, Warehouse

# XML templates for the document format that the outage map expects.
DOCUMENT_XML = (
    "<?xml version='1.0'?>"
    "<outageSummary xmlns:xsi='http://www.w3.org/2001/XMLSchema-instance'"
    " xmlns:xsd='http://www.w3.org/2001/XMLSchema' coopID='{origin}'>"
    "<totals>{counts}</totals><regions type='County'>{regions}</regions></outageSummary>"
)
REGION_XML = "<region><id>{id}</id><name>{name}</name>{counts}</region>"
COUNTS_XML = "<nbrOut>{out}</nbrOut><nbrServed>{served}</nbrServed>"

POLL_ORDER = ["polled_at", "file_id"]

OUTAGE_SUMMARY = TableSpec(
    "outage_summary",
    """file_id bigint, origin string, polled_at timestamp_ntz, county_id string, county string,
    meters_out bigint, meters_served bigint""",
    month_of="polled_at",
)
POLL_QUARANTINE = TableSpec(
    "outage_quarantine",
    "file_id bigint, origin string, polled_at timestamp_ntz, reason string, body string",
)


def validate_and_materialize(files: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Validate polls and materialize the result for reuse. Only rejected polls keep their body."""
    polls = validate_polls(files, code_lists).drop("names")
    return materialize(polls.withColumn("body", expr("IF(reason IS NULL, NULL, body)")))


def quarantine_polls(polls: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine rejected polls with their bodies. They must never be treated as zero outages."""
    warehouse.table(POLL_QUARANTINE).append_absent(
        filter_rejected(polls), ["file_id"], "polled_at"
    )


def unseen_polls(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return files not yet summarized or permanently quarantined, without reading their bodies.

    Polls rejected for an unknown cooperative are retried, as it may have been configured since.
    """
    files = files.withColumn("polled_at", col("modified_at"))
    quarantine = warehouse.table(POLL_QUARANTINE)
    if quarantine.exists():
        rejected = quarantine.read_between(
            "polled_at", *get_column_bounds(files, "polled_at")
        )
        files = find_new_rows(
            files, rejected.filter("reason <> 'unknown_origin'"), ["file_id"]
        )
    return (
        warehouse.table(OUTAGE_SUMMARY)
        .unseen(files, ["file_id"], "polled_at")
        .drop("polled_at")
    )


def load_polls(
    files: DataFrame | str,
    code_lists: DataFrame,
    warehouse: Warehouse,
    *publishers: Callable[[DataFrame], object],
) -> None:
    """Incrementally summarize or quarantine new polls. Already processed files are not read.

    ``files`` is a DataFrame of landed files, or a folder of polls with a subfolder per cooperative.
    Each of the ``publishers`` is called with the new polls after validation. Publishers run first,
    because a poll is considered published once its summary is stored.
    """
    with scratch_scope():
        new_files = landed_files(
            warehouse.spark, files, FEED, partial(unseen_polls, warehouse=warehouse)
        )
        polls = validate_and_materialize(new_files, code_lists)
        for publish in publishers:
            publish(polls)
        run_concurrently(
            warehouse.spark,
            partial(quarantine_polls, polls, warehouse),
            partial(warehouse.table(OUTAGE_SUMMARY).append, build_summary_rows(polls)),
        )


def build_xml_documents(polls: DataFrame) -> DataFrame:
    """Render each accepted poll as an XML document in ``xml_text``."""

    def render_region(county: Column) -> Column:
        counts = fill_template(
            COUNTS_XML, out=county["meters_out"], served=county["meters_served"]
        )
        county_fields = {
            "id": xml_text(county["county_id"]),
            "name": xml_text(county["county"]),
        }
        return fill_template(REGION_XML, counts=counts, **county_fields)

    totals = fill_template(
        COUNTS_XML,
        out=sum_over_counties("meters_out"),
        served=sum_over_counties("meters_served"),
    )
    document = fill_template(
        DOCUMENT_XML,
        origin=escape_xml_attribute("origin"),
        counts=totals,
        regions=array_join(transform("counties", render_region), ""),
    )
    return filter_accepted(polls).select(*POLL_COLUMNS, document.alias("xml_text"))


def publish_xml(polls: DataFrame, path: str) -> DataFrame:
    """Write the accepted polls' XML documents to a new folder, one per line, and return them.

    The ``origin=<cooperative>/is_current=true`` partition holds the latest of these documents, and
    ``is_current=false`` holds the earlier ones, sorted by time. The outage map itself reads the
    fixed paths written by :mod:`meterflow.plans.outages.current`.
    """
    latest = last_per_key(filter_accepted(polls), ["origin"], POLL_ORDER)
    documents = (
        build_xml_documents(polls)
        .join(latest.selectExpr("file_id", "true AS is_current"), "file_id", "left")
        .fillna(False, "is_current")
    )
    lines = documents.withColumnRenamed("xml_text", "line")
    write_lines_by(lines, path, ["origin", "is_current"], POLL_ORDER)
    return documents
