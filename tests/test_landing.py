"""Tests that the sample feeds give the same results from files on disk as from ``landed_files``."""

import os
from datetime import UTC

import pyarrow.parquet as pq
import pytest

from meterflow.cli import main
from meterflow.plans.counters.listings import PAIR_COUNTERS, export_log
from meterflow.plans.counters.sql import COUNTER_LOG_LINES, COUNTER_PAIR_ROWS
from meterflow.plans.documents.archive import ARCHIVE, mirror_documents
from meterflow.plans.outages import publish
from meterflow.plans.outages.sql import (
    OUTAGE_POLL_REJECTS,
    OUTAGE_SUMMARY,
    OUTAGE_XML_PUBLISH,
)
from meterflow.sources.landing import read_landed_folder
from tests.comparison import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    text_of,
)
from tests.samples import write_file


@pytest.fixture(scope="module")
def landed(folders, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    for file in pq.read_table(f"{folders['sample']}/landed_files.parquet").to_pylist():
        path = root / file["feed"] / file["origin"] / str(file["file_id"])
        mtime = file["modified_at"].replace(tzinfo=UTC).timestamp()
        os.utime(write_file(path, file["body"] or ""), (mtime, mtime))
    return root


@pytest.fixture
def assert_same_but_for_ids(folders):
    def assert_matches(result_df, sql):
        expected_sql = f"SELECT * EXCLUDE (file_id) FROM ({sql})"
        assert_matches_sql(result_df.drop("file_id"), folders["sample"], expected_sql)

    return assert_matches


def test_landed_polls_match_reference_sql(
    landed, folders, warehouse, tmp_path, assert_same_but_for_ids
):
    input_args = [f"--polls={landed / 'outage'}", f"--tables={folders['sample']}"]
    main(
        [
            "outage-publish",
            *input_args,
            f"--warehouse={warehouse.root}",
            f"--output={tmp_path}/xml",
        ]
    )
    assert_same_but_for_ids(
        warehouse.table(publish.OUTAGE_SUMMARY).read(), OUTAGE_SUMMARY
    )
    rejects_df = warehouse.table(publish.POLL_QUARANTINE).read().drop("body")
    assert_same_but_for_ids(rejects_df, OUTAGE_POLL_REJECTS)
    xml_lines = "".join(
        map(text_of, tmp_path.glob("xml/origin=*/is_current=*"))
    ).splitlines()
    expected = connect_duckdb(folders["sample"]).sql(
        f"SELECT xml_text FROM ({OUTAGE_XML_PUBLISH})"
    )
    assert sorted(xml_lines) == sorted(text for (text,) in expected.fetchall())


def test_landed_listings_match_reference_sql(
    spark, landed, warehouse, tmp_path, assert_same_but_for_ids
):
    main(
        [
            "counter-load",
            f"--listings={landed / 'counters'}",
            f"--warehouse={warehouse.root}",
        ]
    )
    assert_same_but_for_ids(warehouse.table(PAIR_COUNTERS).read(), COUNTER_PAIR_ROWS)
    lines_df = export_log(spark, str(landed / "counters"), str(tmp_path / "log"))
    assert_same_but_for_ids(lines_df, COUNTER_LOG_LINES)
    sorted_lines = [
        row.line
        for row in lines_df.orderBy("origin", "captured_at", "file_id").collect()
    ]
    assert (
        "".join(map(text_of, sorted(tmp_path.glob("log/origin=*")))).splitlines()
        == sorted_lines
    )


def test_includes_hidden_files_and_opens_only_selected_files(
    spark, warehouse, tmp_path
):
    names = [
        "north/a.pdf",
        "north/_b.pdf",
        "_old/c.pdf",
        ".d 100%.pdf",
        "x/y/empty.PDF",
    ]
    for name in [*names, "north/.a.pdf.crc", "north/notes.txt"]:
        write_file(tmp_path / "in put" / name, "" if "empty" in name else name)
    mirror_documents(str(tmp_path / "in put"), warehouse, "*.{pdf,PDF,crc}")
    mirrored_rows = collect_sorted_rows(
        warehouse.table(ARCHIVE).read(), "string(content)"
    )
    assert mirrored_rows == sorted((name,) for name in [*names[:-1], ""])

    def delete_and_exclude_file(listing_df):
        (tmp_path / "in put/north/a.pdf").unlink()
        return listing_df.filter("file_name <> 'a.pdf'")

    files_df = read_landed_folder(
        spark, str(tmp_path / "in put"), "feed", choose=delete_and_exclude_file
    )
    assert len(files_df.collect()) == len(names)
