"""End-to-end CLI tests, from input files to warehouse tables and exports."""

import json
from datetime import date

import pytest

from meterflow.cli import STREAMING_JOBS, main, discover_queries
from meterflow.plans.billing.load import USAGE_DATA
from meterflow.plans.billing.sql import (
    BILLING_FULL_LOAD,
    BILLING_LOAD_BILLS_ONLY,
    DEMAND_EXTRACT,
)
from meterflow.plans.documents.archive import ARCHIVE, INVENTORY
from meterflow.plans.outages.sql import OUTAGE_ALERTS as ALERTS_SQL
from meterflow.sources.tables import read_table
from meterflow.streaming.inbox import write_delivery
from meterflow.streaming.outages import OUTAGE_ALERTS
from tests.comparison import assert_matches_sql, collect_sorted_rows, text_of
from tests.samples import LISTING, weather_line, write_file


def run(*args, **options):
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


def test_billing_initial_load_incremental_sync_and_restatement(folders, warehouse):
    paths = {"tables": folders["sample"], "warehouse": warehouse.root}
    run("billing-sync", day="2016-12-12", start="2015-01-01", **paths)
    run("billing-sync", day="2016-12-14", only="bills", **paths)
    usage_table = warehouse.table(USAGE_DATA)
    assert_matches_sql(usage_table.read(), folders["sample"], BILLING_LOAD_BILLS_ONLY)
    run("billing-restate", year=2016, month=12, **paths)
    december_sql = (
        f"FROM ({BILLING_FULL_LOAD}) WHERE billing_year = 2016 AND billing_month = 12"
    )
    assert_matches_sql(
        usage_table.read([(2016, 12)]).drop("loaded_on"),
        folders["sample"],
        december_sql,
    )


def test_outage_publish_reads_counties_from_config_file(warehouse, tmp_path):
    counties = {
        "counties": [{"id": 9, "name": "Ash"}, {"id": 1, "name": "Elm"}],
        "counts": [{"name": "Elm", "count": 20}, {"name": "Ash", "count": 10}],
    }
    config_path = str(write_file(tmp_path / "counties.json", json.dumps(counties)))
    write_file(
        tmp_path / "polls/7/now.json", '{"Areas": [{"County": "Ash", "Count": 4}]}'
    )
    paths = {
        "polls": tmp_path / "polls",
        "output": tmp_path / "xml",
        "warehouse": warehouse.root,
    }
    run("outage-publish", "--counties", "7", config_path, **paths)
    first_region = (
        "<region><id>9</id><name>Ash</name><nbrOut>4</nbrOut><nbrServed>10</nbrServed>"
    )
    assert f"'County'>{first_region}" in text_of(
        tmp_path / "xml/origin=7/is_current=true"
    )


def test_counter_and_document_jobs_read_input_folders(warehouse, tmp_path):
    folder = write_file(tmp_path / "in/fw/a.txt", LISTING).parents[1]
    run("counter-log", listings=folder, output=tmp_path / "log")
    assert ",12,3400," in text_of(tmp_path / "log/origin=fw")
    for job, spec in {
        "document-mirror": ARCHIVE,
        "document-inventory": INVENTORY,
    }.items():
        run(job, folder=folder, warehouse=warehouse.root)
        assert collect_sorted_rows(
            warehouse.table(spec).read(), "origin", "file_name"
        ) == [("fw", "a.txt")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_every_streaming_job_starts_on_an_empty_inbox(
    folders, warehouse, tmp_path, name
):
    (tmp_path / "inbox").mkdir()
    inbox_args = [f"--inbox={tmp_path / 'inbox'}"] * STREAMING_JOBS[name][1]
    run("stream", name, *inbox_args, tables=folders["sample"], warehouse=warehouse.root)
    assert len(list((tmp_path / "warehouse/_progress").iterdir())) == 1


def test_streaming_job_processes_backlog_and_terminates(
    spark, folders, warehouse, tmp_path
):
    paths = {"inbox": str(tmp_path / "inbox"), "warehouse": warehouse.root}
    write_delivery(
        read_table(spark, folders["sample"], "landed_files"), paths["inbox"], "all"
    )
    with pytest.raises(SystemExit, match="--tables"):
        run("stream", "outage-alerts", **paths)
    run("stream", "outage-alerts", tables=folders["sample"], **paths)
    assert_matches_sql(
        warehouse.table(OUTAGE_ALERTS).read(), folders["sample"], ALERTS_SQL
    )


def test_query_command_runs_queries_by_name(spark, folders, tmp_path):
    run("query", "demand_extract", tables=folders["sample"], output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), folders["sample"], DEMAND_EXTRACT
    )
    assert all(query.__doc__ for query in discover_queries().values())
    with pytest.raises(SystemExit):
        run("query", "no_such_query", tables=folders["sample"])
