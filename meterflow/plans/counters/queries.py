"""Firewall counter jobs and reports that run on a folder of source tables.

All tables and exports are written to a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.execution import create_scratch_folder
from meterflow.plans.counters import listings, traffic
from meterflow.plans.counters.listings import DEFAULT_CHAIN, FEED
from meterflow.sources.tables import read_feed
from meterflow.sources.warehouse import Warehouse


def counter_pair_rows(
    spark: SparkSession, folder: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Load the listings and return the stored counters per listing and address pair."""
    warehouse = Warehouse.scratch(spark)
    listings.load_listings(read_feed(spark, folder, FEED), warehouse, chain)
    return warehouse.table(listings.PAIR_COUNTERS).read()


def counter_rule_rejects(
    spark: SparkSession, folder: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Return quarantined rule lines with rejection reasons. The log excludes their traffic."""
    warehouse = Warehouse.scratch(spark)
    listings.quarantine_rules(read_feed(spark, folder, FEED), warehouse, chain)
    return warehouse.table(listings.RULE_QUARANTINE).read()


def counter_log_lines(
    spark: SparkSession, folder: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Export and return one time-series log line per listing."""
    path = f"{create_scratch_folder(spark, 'export')}/counter_log"
    return listings.export_log(spark, read_feed(spark, folder, FEED), path, chain)


def counter_deltas(
    spark: SparkSession, folder: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Return traffic per interval and address pair, accounting for counter resets."""
    return traffic.deltas(listings.pair_counters(read_feed(spark, folder, FEED), chain))


def counter_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five source IPs by bytes sent, per firewall and day."""
    return traffic.get_top_talkers(counter_deltas(spark, folder))


def approx_heavy_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source IPs that account for at least one percent of total bytes."""
    return traffic.find_heavy_hitters(counter_deltas(spark, folder))
