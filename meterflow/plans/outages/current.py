"""Publish each cooperative's current XML document at a fixed path for the outage map to poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterflow.operators.merge import last_per_key
from meterflow.paths import SharedPath
from meterflow.plans.outages.polls import filter_accepted
from meterflow.plans.outages.publish import POLL_ORDER, build_xml_documents
from meterflow.sources.warehouse import TableSpec, Warehouse

CURRENT_POLLS = TableSpec(
    "outage_current",
    "file_id bigint, origin string, polled_at timestamp_ntz, xml_text string",
)


def document_name() -> Column:
    """Build the ``<origin>.xml`` file name.

    Origins that could collide on some file systems are sanitized and given a hash suffix.
    """
    return expr(r"""concat(IF(origin RLIKE r'\A[a-z0-9][a-z0-9-]{0,63}\z', origin,
                      concat(left(regexp_replace(origin, '[^A-Za-z0-9]', '-'), 64), '~',
                             left(sha2(origin, 256), 32))), '.xml') AS document_name""")


def publish_current(polls: DataFrame, warehouse: Warehouse, folder: str) -> None:
    """Update the current XML document of each cooperative in the validated ``polls``.

    Each document reflects the latest accepted poll across all runs, so late or duplicate polls have
    no effect. The table is updated before any file is replaced, so a failed run is safe to retry.
    """
    table = warehouse.table(CURRENT_POLLS)
    latest = build_xml_documents(
        last_per_key(polls.filter("reason IS NULL"), ["origin"], POLL_ORDER)
    )
    table.overwrite(
        last_per_key(latest.unionByName(table.read()), ["origin"], POLL_ORDER)
    )
    affected = table.read().join(
        filter_accepted(polls).select("origin").distinct(), "origin", "left_semi"
    )
    # Safe to iterate on the driver: there is one small document per configured cooperative.
    for file_name, xml_text in affected.select(
        document_name(), "xml_text"
    ).toLocalIterator():
        (SharedPath(warehouse.spark, folder) / file_name).replace_text(xml_text)


def read_current(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return each cooperative's current poll, with the ``xml_text`` published in ``folder``."""
    current = warehouse.table(CURRENT_POLLS).read()
    if not current.isEmpty():
        files = warehouse.spark.read.text(
            folder, wholetext=True, pathGlobFilter="*.xml"
        )
        docs = files.selectExpr(
            "_metadata.file_name AS document_name", "value AS xml_text"
        )
        current = (
            current.drop("xml_text")
            .select("*", document_name())
            .join(docs, "document_name")
        )
    return current.select("origin", "file_id", "polled_at", "xml_text")
