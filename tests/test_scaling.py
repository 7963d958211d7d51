"""Tests for query plan properties that matter at scale, such as pushdown and skew handling."""

import re
from datetime import date

import pytest
from meterflow.operators.joins import broadcast_if_small, lookup_join
from meterflow.operators.merge import first_per_key
from meterflow.operators.sequences import range_chunks, time_chunks
from meterflow.plans.billing.load import BillingRun, sync_billing
from meterflow.plans.billing.queries import billing_extract, demand_extract
from meterflow.plans.billing.source import BillingSource
from meterflow.plans.counters.listings import build_log_lines
from meterflow.plans.counters.queries import counter_deltas
from meterflow.plans.outages.queries import outage_episodes
from meterflow.plans.weather.queries import weather_freeze_spells, weather_hourly_series
from meterflow.sources.tables import conform_to_schema, read_table
from meterflow.sources.warehouse import Warehouse

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) v"
    )


def test_extracts_push_down_start_date_and_prune_columns(spark, folders, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    billing_plan = get_final_plan(
        billing_extract(spark, folders["sample"], date(2016, 12, 1))
    )
    assert (
        "GreaterThanOrEqual(dts,2016-12-01T00:00)" in billing_plan
        and "usage_qty" not in billing_plan
    )
    demand_plan = get_final_plan(
        demand_extract(spark, folders["sample"], date(2016, 12, 1))
    )
    assert "GreaterThanOrEqual(reading_date,2016-12-01T00:00)" in demand_plan


@pytest.mark.parametrize("id_type", ["bigint", "decimal(10)", "decimal(38,10)"])
def test_id_range_pushdown_avoids_full_scan_for_outlier_id(
    spark, table, tmp_path, configure, plans_run, id_type
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    invoices_df = spark.range(10_000).selectExpr(
        f"CAST(id AS {id_type}) AS bill_key", "id AS invoiceno"
    )
    invoices_df.write.parquet(str(tmp_path / "lines"))
    tables = {name: table(name) for name in BillingSource.__annotations__} | {
        "billing_summary": table(
            "billing_summary", (3,), *((n,) for n in range(9_900, 10_000))
        ),
        "invoice_master": conform_to_schema(
            spark.read.parquet(str(tmp_path / "lines")), "invoice_master"
        ),
    }
    sources = []
    plans = plans_run(lambda: sources.append(BillingSource(**tables).narrowed()))
    filtered_df = sources[0].invoice_master
    pushdown_pattern = (
        r"GreaterThanOrEqual\(bill_key,(\d+)[.0]*\),LessThanOrEqual\(bill_key,(\d+)"
    )
    id_ranges = set(re.findall(pushdown_pattern, plans))
    assert (
        filtered_df.count()
        == sum(int(high) - int(low) + 1 for low, high in id_ranges)
        == 101
    )
    assert not set(filtered_df.inputFiles()) & set(
        tables["invoice_master"].inputFiles()
    )


def test_start_date_pushes_down_key_bounds_to_all_large_tables(
    spark, folders, warehouse, plans_run
):
    source = BillingSource.read(spark, folders["sample"])
    plans = plans_run(
        lambda: sync_billing(source, warehouse, BillingRun(start=date(2016, 12, 12)))
    )
    for key in ("bill_key", "bill_id", "tometerreadingid", "reading_id"):
        assert f"GreaterThanOrEqual({key}," in plans


def test_backfill_does_not_rescan_source_for_each_run(
    spark, folders, tmp_path, rows_read
):
    source = BillingSource.read(spark, folders["sample"])
    runs = [BillingRun(date(2016, 12, day)) for day in (12, 13, 14)]
    single_run_row_count = rows_read(
        lambda: sync_billing(source, Warehouse(spark, f"{tmp_path}/one"), runs[0])
    )
    backfill_row_count = rows_read(
        lambda: sync_billing(source, Warehouse(spark, f"{tmp_path}/three"), *runs)
    )
    assert 0 < backfill_row_count < 1.5 * single_run_row_count


def test_range_chunks_bounds_chunk_count_and_splits_tied_timestamps(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "200"})
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS k", "0 AS t", "id"
    )
    chunk_sizes_df = range_chunks(df, ["k", "t", "id"]).groupBy("k", "chunk").count()
    chunk_count, max_chunk_size = chunk_sizes_df.selectExpr(
        "count(*)", "max(count)"
    ).first()
    assert chunk_count < 100 + 200 and max_chunk_size < 1_000


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    post_shuffle, pre_shuffle = get_final_plan(
        first_per_key(skewed, ["k"], ["v"])
    ).split("Exchange")
    assert (
        "WindowGroupLimit" in pre_shuffle
        and "Partial" in pre_shuffle
        and "Final" in post_shuffle
    )


def test_lookup_join_with_own_aggregate_uses_skew_join(skewed, configure):
    configure(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "skew=true" in get_final_plan(
        lookup_join(skewed, skewed.groupBy("k").count(), ["k"])
    )


def test_code_list_is_broadcast_only_below_file_size_threshold(
    spark, folders, configure
):
    configure(NO_AUTOMATIC_BROADCAST)
    codes_df = read_table(spark, folders["sample"], "code_lists")
    df = spark.range(10).selectExpr("'RT' || id AS code")
    assert "Broadcast" in get_final_plan(df.join(broadcast_if_small(codes_df), "code"))
    assert "Broadcast" not in get_final_plan(
        df.join(broadcast_if_small(codes_df, 100), "code")
    )


@pytest.mark.parametrize("partitions", [8, 4000])
def test_time_chunk_count_scales_with_shuffle_partitions(spark, configure, partitions):
    hourly_df = spark.range(365 * 24).selectExpr(
        "TIMESTAMP_NTZ '2015-01-01' + id * INTERVAL 1 HOUR t"
    )
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    chunks = [
        chunk for (chunk,) in hourly_df.select(time_chunks(hourly_df, "t")).collect()
    ]
    assert chunks == sorted(chunks) and len(set(chunks)) in (partitions, partitions + 1)


@pytest.mark.parametrize(
    "query",
    [counter_deltas, weather_hourly_series, weather_freeze_spells, outage_episodes],
)
def test_chunked_windows_scan_input_once(spark, folders, query):
    assert get_final_plan(query(spark, folders["sample"])).count("FileScan") == 1


def test_listings_with_enough_partitions_are_parsed_without_shuffle(spark):
    files_df = spark.range(0, 64, 1, spark.sparkContext.defaultParallelism).selectExpr(
        "id AS file_id",
        "'fw' AS origin",
        "localtimestamp() AS modified_at",
        "string(id) AS body",
    )
    assert "Exchange" not in get_final_plan(build_log_lines(files_df))
