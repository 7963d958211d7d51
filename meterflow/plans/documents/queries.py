"""Bill document jobs that run on a folder of source tables and a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.documents import archive
from meterflow.plans.documents.archive import ARCHIVE_FEED, DOCUMENT_KEY, SUPPLIER_FEED
from meterflow.sources.tables import read_feed
from meterflow.sources.warehouse import Warehouse


def _run_mirror(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the existing archive, mirror the supplier feed, and return metadata and outcomes."""
    warehouse = Warehouse.scratch(spark)
    archive.mirror_documents(read_feed(spark, folder, ARCHIVE_FEED), warehouse)
    outcomes = archive.mirror_documents(
        read_feed(spark, folder, SUPPLIER_FEED), warehouse
    )
    return archive.describe_archive(warehouse), outcomes


def bill_document_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the inventory of archive and supplier documents."""
    warehouse = Warehouse.scratch(spark)
    archive.rebuild_inventory(
        read_feed(spark, folder, ARCHIVE_FEED, SUPPLIER_FEED), warehouse
    )
    return warehouse.table(archive.INVENTORY).read()


def bill_document_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the supplier feed and return each archived document's metadata and outcome."""
    metadata, outcomes = _run_mirror(spark, folder)
    return metadata.join(outcomes, DOCUMENT_KEY, "left").selectExpr(
        *DOCUMENT_KEY,
        "coalesce(outcome, 'kept') AS outcome",
        "size_bytes",
        "modified_at",
        "content_sha256",
    )


def bill_document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents in the mirrored archive with identical content under different names."""
    metadata, _ = _run_mirror(spark, folder)
    return archive.copies(metadata)


def bill_document_silent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return changed documents that mirroring misses because size and modification time match."""
    archive_files, supplier_files = (
        archive.documents(spark, read_feed(spark, folder, feed))
        for feed in (ARCHIVE_FEED, SUPPLIER_FEED)
    )
    return archive.find_silent_changes(archive_files, supplier_files)
