"""Tests for document inventory and mirroring, using files on disk."""

import hashlib
import os
from datetime import datetime

import pytest

from meterflow.plans.documents import archive
from tests.comparison import collect_sorted_rows
from tests.samples import write_file


def write_files(root, **files):
    for name, (content, mtime) in files.items():
        os.utime(write_file(root / "north" / f"{name}.pdf", content), (mtime, mtime))
    return str(root)


def test_inventory_filters_by_pattern_and_includes_empty_files(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "bills", empty=(b"", 60), **{"a 100%": (b"\xff\x00", 120)}
    )
    write_file(tmp_path / "bills" / "north" / "notes.txt", "no bill")
    archive.rebuild_inventory(folder, warehouse, pattern="*.pdf")
    assert collect_sorted_rows(warehouse.table(archive.INVENTORY).read()) == [
        ("bill_remote", "north", "a 100%.pdf", "pdf", 2, datetime(1970, 1, 1, 0, 2), 1),
        ("bill_remote", "north", "empty.pdf", "pdf", 0, datetime(1970, 1, 1, 0, 1), 1),
    ]


def test_mirror_compares_size_and_mtime_and_recovers_from_interruption(
    warehouse, tmp_path, stop_once_at
):
    old_file = (b"old", 100)
    archive.mirror_documents(
        write_files(tmp_path / "first", a=old_file, b=old_file, c=old_file, d=old_file),
        warehouse,
    )
    source_folder = write_files(
        tmp_path / "second",
        b=(b"new", 100),
        c=(b"new", 50),
        d=(b"\xff", 100),
        e=(b"new", 100),
    )

    def get_archived_contents():
        content_by_digest = {
            hashlib.sha256(content).hexdigest(): content
            for content in (b"old", b"new", b"\xff")
        }
        file_digests = collect_sorted_rows(
            archive.describe_archive(warehouse), "file_name", "content_sha256"
        )
        return [content_by_digest[digest] for _, digest in file_digests]

    stop_once_at(archive.ARCHIVE)
    with pytest.raises(InterruptedError):
        archive.mirror_documents(source_folder, warehouse)
    assert get_archived_contents() == [b"old"] * 4
    outcomes = collect_sorted_rows(
        archive.mirror_documents(source_folder, warehouse), "file_name", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == [
        "unchanged",
        "replaced",
        "replaced",
        "added",
    ]
    assert set(
        collect_sorted_rows(
            archive.mirror_documents(source_folder, warehouse), "outcome"
        )
    ) == {("unchanged",)}
    assert get_archived_contents() == [b"old", b"old", b"new", b"\xff", b"new"]
