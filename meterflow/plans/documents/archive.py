"""Inventory wholesale bill documents and mirror supplier documents into the archive.

Documents are compared by name, size and modification time. Content is read only for storage or
hashing, and is shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from meterflow.execution import materialize
from meterflow.operators.joins import lookup_join
from meterflow.operators.merge import last_per_key
from meterflow.sources.landing import read_landed_folder
from meterflow.sources.warehouse import TableSpec, Warehouse

ARCHIVE_FEED = "bill_archive"
SUPPLIER_FEED = "bill_remote"
DOCUMENT_KEY = ["origin", "file_name"]

INVENTORY = TableSpec(
    "document_inventory",
    """feed string, origin string, file_name string, file_extension string, size_bytes bigint,
    modified_at timestamp_ntz, versions bigint""",
)
# Append-only. The row with the highest revision is a document's current version.
ARCHIVE = TableSpec(
    "document_archive",
    """origin string, file_name string, revision int, size_bytes bigint, modified_at timestamp_ntz,
    content binary""",
)


def documents(
    spark: SparkSession,
    files: DataFrame | str,
    feed: str = SUPPLIER_FEED,
    pattern: str = "*",
) -> DataFrame:
    """Return files with ``content`` and ``size_bytes`` from landed rows or a feed folder."""
    if isinstance(files, str):
        return read_landed_folder(spark, files, feed, pattern)
    return files.selectExpr(
        "*",
        "binary(coalesce(body, '')) AS content",
        "bigint(coalesce(octet_length(body), 0)) AS size_bytes",
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    return last_per_key(files, DOCUMENT_KEY, ["modified_at", "file_id"])


def rebuild_inventory(
    files: DataFrame | str,
    warehouse: Warehouse,
    feed: str = SUPPLIER_FEED,
    pattern: str = "*",
) -> None:
    """Overwrite the inventory with the latest file metadata for each path.

    ``files`` is a DataFrame of landed files, or a folder whose files matching ``pattern`` are
    listed under ``feed``.
    """
    extension_expr = (
        "IF(contains(file_name, '.'), lower(substring_index(file_name, '.', -1)), '')"
    )
    warehouse.table(INVENTORY).overwrite(
        documents(warehouse.spark, files, feed, pattern)
        .groupBy("feed", *DOCUMENT_KEY)
        .agg(
            expr("max(struct(modified_at, file_id, size_bytes)) AS latest"),
            expr("count(*) AS versions"),
        )
        .selectExpr("*", "latest.*", f"{extension_expr} AS file_extension")
    )


def mirror_documents(
    files: DataFrame | str, warehouse: Warehouse, pattern: str = "*"
) -> DataFrame:
    """Archive new documents and those whose size or modification time changed, without deleting.

    Returns the ``outcome`` of each incoming document: added, replaced or unchanged. Replacements
    are appended as new revisions, so an interrupted run cannot lose stored content.
    """
    archive = warehouse.table(ARCHIVE)
    incoming = documents(warehouse.spark, files, pattern=pattern)
    latest_revisions = last_per_key(
        archive.read(), DOCUMENT_KEY, ["revision"]
    ).selectExpr(*DOCUMENT_KEY, "struct(revision, size_bytes, modified_at) AS held")
    outcome_expr = """CASE WHEN held IS NULL THEN 'added'
                      WHEN held.size_bytes = size_bytes AND held.modified_at = modified_at
                      THEN 'unchanged' ELSE 'replaced' END"""
    outcomes = materialize(
        _get_latest_files(incoming)
        .join(latest_revisions, DOCUMENT_KEY, "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "file_id",
            f"{outcome_expr} AS outcome",
            "coalesce(held.revision, 0) + 1 AS revision",
        )
    )
    changes = outcomes.filter("outcome <> 'unchanged'")
    archive.append(incoming.join(changes, [*DOCUMENT_KEY, "file_id"]))
    return outcomes.select(*DOCUMENT_KEY, "outcome")


def describe_archive(warehouse: Warehouse) -> DataFrame:
    """Return the size, modification time and SHA-256 of each document's latest revision.

    The size and hash are computed from the stored content.
    """
    revisions = (
        warehouse.table(ARCHIVE)
        .read()
        .selectExpr(
            *DOCUMENT_KEY,
            "revision",
            "bigint(length(content)) AS size_bytes",
            "modified_at",
            "sha2(content, 256) AS content_sha256",
        )
    )
    return last_per_key(revisions, DOCUMENT_KEY, ["revision"]).drop("revision")


def find_silent_changes(
    archive_files: DataFrame, supplier_files: DataFrame
) -> DataFrame:
    """Find documents with matching metadata but different content, which mirroring would skip.

    Both inputs come from :func:`documents`. Content is hashed first to avoid shuffling it.
    """

    def get_latest_hashes(files: DataFrame, hash_column: str) -> DataFrame:
        hashed = files.withColumn(hash_column, sha2("content", 256))
        return _get_latest_files(hashed).select(*join_keys, hash_column)

    join_keys = [*DOCUMENT_KEY, "size_bytes", "modified_at"]
    return (
        get_latest_hashes(archive_files, "archive_sha256")
        .join(get_latest_hashes(supplier_files, "supplier_sha256"), join_keys)
        .filter("archive_sha256 <> supplier_sha256")
    )


def copies(metadata: DataFrame) -> DataFrame:
    """Find non-empty documents with duplicate content and identify the earliest in each group."""
    non_empty = materialize(metadata.filter("size_bytes > 0"))
    content_key = ["content_sha256", "size_bytes"]
    groups = non_empty.groupBy(content_key).agg(
        expr("count(*) AS copies"),
        expr("min(struct(modified_at, origin, file_name)) AS earliest"),
    )
    return lookup_join(
        non_empty, groups.filter("copies > 1"), content_key, "inner"
    ).selectExpr(
        *DOCUMENT_KEY,
        "size_bytes",
        "copies",
        "earliest.origin AS first_origin",
        "earliest.file_name AS first_name",
    )
