"""Tests for parsing, quarantining and publishing outage polls. Malformed polls are synthetic."""

import re
from datetime import datetime
from xml.etree import ElementTree

from meterflow.plans.outages import publish
from meterflow.plans.outages.current import document_name
from meterflow.plans.outages.polls import validate_polls
from tests.comparison import collect_sorted_rows, text_of
from tests.samples import COUNTIES, write_file


def poll(*counts):
    entries = ", ".join(
        f'{{"County": "A & <B>", "Count": {count}}}' for count in counts
    )
    return f'{{"Areas": [{{"County": "Elsewhere", "Count": "many"}}, {entries}]}}'


REJECTION_REASON_BY_BODY = {
    "{}": None,
    '{"Areas": null}': None,
    '{"Areas": [], "Note": 1, "Note": 2}': None,
    poll("null", '"5"'): None,
    '{"Areas": [{"County": {"a": 1, "a": 2}, "Count": -0}], "Note": "\\" -0 "}': None,
    None: "bad_json",
    "": "bad_json",
    "{bad": "bad_json",
    "{} {}": "bad_json",
    '{},{"seal":"0"}]}': "bad_json",
    "[{}]": "bad_json",
    "{'Areas': []}": "bad_json",
    '{"Note": NaN}': "bad_json",
    '{"Areas": "down"}': "bad_areas",
    '{"Areas": {}}': "bad_areas",
    '{"Areas": [null]}': "bad_areas",
    poll(3, "null"): "bad_count",
    poll("2.0"): "bad_count",
    poll(-1): "bad_count",
    poll("-0"): "bad_count",
    poll('"s5"'): "bad_count",
    poll(1234567890): "bad_count",
}


def assess_poll_bodies(table, *bodies):
    modified_at = datetime(2024, 1, 2)
    rows = [
        (file_id, "outage", "co'op", "poll", modified_at, body)
        for file_id, body in enumerate(bodies)
    ]
    return validate_polls(table("landed_files", *rows), table("code_lists", *COUNTIES))


def test_only_valid_polls_are_accepted(table):
    reasons = collect_sorted_rows(
        assess_poll_bodies(table, *REJECTION_REASON_BY_BODY), "file_id", "reason"
    )
    assert (
        dict(zip(REJECTION_REASON_BY_BODY, (reason for _, reason in reasons)))
        == REJECTION_REASON_BY_BODY
    )


def test_current_document_is_well_formed_xml_with_latest_count(table, tmp_path):
    publish.publish_xml(
        assess_poll_bodies(table, poll(1), poll(3, '"5"'), "{bad"),
        str(tmp_path / "xml"),
    )
    (origin_folder,) = (tmp_path / "xml").glob("origin=*")
    document = ElementTree.fromstring(text_of(origin_folder / "is_current=true"))
    assert document.get("coopID") == "co'op"
    assert [element.text for element in document.find("totals")] == ["5", "150"]
    regions = [
        [element.text for element in region] for region in document.find("regions")
    ]
    assert regions == [["2", "A & <B>", "5", "100"], ["1", "{counts}", "0", "50"]]
    assert len(text_of(origin_folder / "is_current=false").splitlines()) == 1


def test_load_polls_is_idempotent_and_quarantines_empty_files(
    table, warehouse, tmp_path
):
    multiline_json = poll(4).replace(",", ",\n")
    files = {"co'op/a.json": multiline_json, "co'op/b c.json": "", "other/a.json": "{}"}
    for name, body in files.items():
        write_file(tmp_path / "polls" / name, body)
    for _ in range(2):
        publish.load_polls(
            str(tmp_path / "polls"), table("code_lists", *COUNTIES), warehouse
        )
    summary = collect_sorted_rows(
        warehouse.table(publish.OUTAGE_SUMMARY).read(), "county_id", "meters_out"
    )
    assert summary == [("1", 0), ("2", 4), ("TOTAL", 4)]
    rejects = collect_sorted_rows(
        warehouse.table(publish.POLL_QUARANTINE).read(), "origin", "reason", "body"
    )
    assert rejects == [("co'op", "bad_json", ""), ("other", "unknown_origin", "{}")]


def test_incremental_load_processes_only_new_polls(table, warehouse, tmp_path):
    counts = []
    for name, body in {"a.json": poll(4), "b.json": "{bad", "c.json": poll(5)}.items():
        write_file(tmp_path / "polls/co'op" / name, body)
        counties_df = table("code_lists", *COUNTIES)
        capture_count = lambda polls_df: counts.append(polls_df.count())
        publish.load_polls(
            str(tmp_path / "polls"), counties_df, warehouse, capture_count
        )
    assert counts == [1, 1, 1]


def test_quarantined_poll_is_reprocessed_after_cooperative_is_configured(
    table, warehouse
):
    files_df = table(
        "landed_files", (1, "outage", "co'op", "poll", datetime(2024, 1, 2), poll(4))
    )
    for counties in ([], [], COUNTIES):
        publish.load_polls(files_df, table("code_lists", *counties), warehouse)
    assert warehouse.table(publish.POLL_QUARANTINE).read().count() == 1
    assert warehouse.table(publish.OUTAGE_SUMMARY).read().count() == 3


def test_document_names_are_unique_per_origin(table):
    origins = ["7", "abc", "ABC", "a/b", "a-b", "a b", "..", "", "x" * 300, "x" * 301]
    names_df = table("origin string", *((origin,) for origin in origins)).select(
        document_name()
    )
    names = {name.lower() for (name,) in names_df.collect()}
    assert len(names) == len(origins) and {"7.xml", "abc.xml"} < names
    assert all(re.fullmatch(r"[a-z0-9~-]{1,100}\.xml", name) for name in names)
