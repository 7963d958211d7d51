"""Publishes decoded snapshots (editions) of warehouse tables' current rows for external tools.

A warehouse table's directory also holds superseded rows and dimension ids, so only this library can
read it. A published table is plain Parquet, with a *manifest* at a stable path listing its files::

    <destination>/usage_data/current/manifest
    <destination>/usage_data/editions/<id>/part-*.parquet

This is the symlink manifest format that Hive, Trino and Athena read as a table. Unlike a directory,
the manifest can be replaced atomically, so readers always see one complete snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.execution import run_concurrently
from meterflow.paths import SharedPath, input_paths
from meterflow.plans.billing.load import USAGE_DATA
from meterflow.plans.counters.listings import PAIR_COUNTERS
from meterflow.plans.documents.archive import INVENTORY
from meterflow.plans.outages.publish import OUTAGE_SUMMARY
from meterflow.plans.services.history import ACCOUNT_HISTORY
from meterflow.plans.services.sync import (
    ROUTE_COLUMNS,
    stored_accounts,
    stored_locations,
)
from meterflow.plans.weather.load import RUN_LOG, stored_observations
from meterflow.plans.weather.replica import TEMPERATURE_REPLICA
from meterflow.sources.warehouse import TableSpec, Warehouse


def _as_stored(spec: TableSpec) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.table(spec).read()


TABLE_READERS = {
    "usage_data": _as_stored(USAGE_DATA),
    "observations": stored_observations,
    "accounts": lambda warehouse: stored_accounts(warehouse).drop(
        "row_no", *ROUTE_COLUMNS
    ),
    "routes": lambda warehouse: stored_accounts(warehouse).select(
        "accountno", *ROUTE_COLUMNS
    ),
    "locations": stored_locations,
    "account_history": _as_stored(ACCOUNT_HISTORY),
    "temperatures": _as_stored(TEMPERATURE_REPLICA),
    "weather_run_log": _as_stored(RUN_LOG),
    "outage_summary": _as_stored(OUTAGE_SUMMARY),
    "pair_counters": _as_stored(PAIR_COUNTERS),
    "document_inventory": _as_stored(INVENTORY),
}


def publish_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    destination: str,
    schema: str | None = None,
) -> None:
    """Publish a new snapshot of each named table in ``TABLE_READERS``, keeping earlier snapshots.

    If ``schema`` is given, also register each table as a view of the same name in that Spark
    catalog schema.
    """
    if unknown_tables := set(table_names) - TABLE_READERS.keys():
        raise ValueError(
            f"These tables cannot be published: {', '.join(sorted(unknown_tables))}"
        )
    spark = warehouse.spark

    def publish_table(name: str) -> None:
        snapshot_path = SharedPath(
            spark, f"{destination}/{name}/editions/{uuid.uuid4().hex}"
        ).qualified()
        TABLE_READERS[name](warehouse).write.parquet(snapshot_path)
        files = input_paths(spark.read.parquet(snapshot_path))
        _get_manifest_path(spark, destination, name).replace_text(
            "".join(f"{file}\n" for file in files)
        )
        if schema:
            view_sql = f"CREATE OR REPLACE VIEW IDENTIFIER(?) AS FROM parquet.`{snapshot_path}` SELECT *"
            spark.sql(view_sql, args=[f"{schema}.{name}"])

    run_concurrently(spark, *(partial(publish_table, name) for name in table_names))


def read_published(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Read a published table from the files in its manifest, as an external reader would."""
    return spark.read.parquet(
        *_get_manifest_path(spark, destination, name).read_text().splitlines()
    )


def _get_manifest_path(spark: SparkSession, destination: str, name: str) -> SharedPath:
    return SharedPath(spark, f"{destination}/{name}/current/manifest")
