"""Streaming jobs that publish outage polls, raise and clear alerts, and monitor feed health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import materialize
from meterflow.paths import SharedPath
from meterflow.plans.outages import publish
from meterflow.plans.outages.current import publish_current
from meterflow.plans.outages.history import detect_new_alerts
from meterflow.plans.outages.polls import FEED, POLL_COLUMNS, validate_polls
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.text_files import write_lines_by
from meterflow.sources.warehouse import TableSpec, Warehouse
from meterflow.streaming.inbox import (
    TablesOrLoader,
    resolve_tables,
    read_inbox,
    start_job,
)

OUTAGE_ALERTS = TableSpec(
    "outage_alerts",
    """file_id bigint, county_id string, origin string, polled_at timestamp_ntz, alert string,
    meters_out bigint, meters_served bigint""",
)
FEED_HEALTH = TableSpec(
    "outage_feed_health",
    """origin string, poll_date date, polls bigint, rejected_polls bigint,
    last_accepted_at timestamp_ntz""",
    month_of="poll_date",
)
COUNTED_POLLS = TableSpec(
    "outage_counted_polls",
    "file_id bigint, polled_at timestamp_ntz",
    month_of="polled_at",
)


def _read_poll_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return read_inbox(spark, inbox, SCHEMAS["landed_files"]).filter(col("feed") == FEED)


def start_outage_publishing(
    inbox: str,
    code_lists: TablesOrLoader[DataFrame],
    warehouse: Warehouse,
    xml_root: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Summarise or quarantine each poll in incoming ``landed_files``, regardless of arrival order.

    ``<xml_root>/current`` holds each cooperative's latest document at a fixed path. Each batch's
    documents are published atomically under ``<xml_root>/batch=<n>/origin=<cooperative>``.
    ``xml_root`` defaults to the warehouse's ``outage_xml`` folder.
    """
    output_root = SharedPath(
        warehouse.spark, xml_root or f"{warehouse.root}/outage_xml"
    )
    publish_latest = partial(
        publish_current, warehouse=warehouse, folder=f"{output_root}/current"
    )

    def archive_batch(batch_id: int, polls: DataFrame) -> None:
        folder = output_root / f"batch={batch_id}"
        if not folder.exists():
            lines = publish.build_xml_documents(polls).withColumnRenamed(
                "xml_text", "line"
            )
            write_lines_by(lines, str(folder), ["origin"], publish.POLL_ORDER)

    def publish_polls(files: DataFrame, batch_id: int) -> None:
        publishers = publish_latest, partial(archive_batch, batch_id)
        publish.load_polls(
            files.distinct(), resolve_tables(code_lists), warehouse, *publishers
        )

    files = _read_poll_stream(warehouse.spark, inbox)
    return start_job("outage_publishing", files, publish_polls, warehouse, every)


def start_outage_alerts(
    inbox: str,
    code_lists: TablesOrLoader[DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert when a county's outage becomes major and when it ends.

    Polls must arrive in order. A county's only state is its latest stored alert, so no state is
    lost on restart.
    """
    alerts_table = warehouse.table(OUTAGE_ALERTS)

    def append_alerts(files: DataFrame, batch_id: int) -> None:
        polls = validate_polls(files, resolve_tables(code_lists))
        alerts_table.append(detect_new_alerts(polls, alerts_table.read()), batch_id)

    files = _read_poll_stream(warehouse.spark, inbox)
    return start_job("outage_alerts", files, append_alerts, warehouse, every)


def start_feed_health(
    inbox: str,
    code_lists: TablesOrLoader[DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Count total and rejected polls per cooperative and UTC day to monitor feed health.

    Each poll is counted exactly once, on its poll date, even if it arrives late or is redelivered.
    """
    health_table = warehouse.table(FEED_HEALTH)
    counted_table = warehouse.table(COUNTED_POLLS)

    def count_polls(files: DataFrame, batch_id: int) -> None:
        timestamped_files = files.withColumn("polled_at", col("modified_at"))
        new_files = counted_table.unseen(timestamped_files, ["file_id"], "polled_at")
        validated = validate_polls(new_files, resolve_tables(code_lists)).select(
            *POLL_COLUMNS, "reason"
        )
        polls = materialize(validated.distinct())
        new_counts = polls.selectExpr(
            "origin",
            "to_date(polled_at) AS poll_date",
            "1L AS polls",
            "bigint(reason IS NOT NULL) AS rejected_polls",
            "IF(reason IS NULL, polled_at, NULL) AS last_accepted_at",
        )
        partitions = health_table.partitions_of(new_counts)
        sum_exprs = [F.sum(name).alias(name) for name in ("polls", "rejected_polls")]
        daily_stats = new_counts.union(health_table.read(partitions)).groupBy(
            "origin", "poll_date"
        )
        daily_stats = daily_stats.agg(
            *sum_exprs, F.max("last_accepted_at").alias("last_accepted_at")
        )
        # Mark the polls as counted last so that a retried batch finds the same new polls.
        health_table.replace_partitions(daily_stats, partitions, batch_id)
        counted_table.append(polls, batch_id)

    files = _read_poll_stream(warehouse.spark, inbox)
    return start_job("feed_counts", files, count_polls, warehouse, every)
