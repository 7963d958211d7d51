"""Readers for the landing folders where collectors write polls, listings, documents and pages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    timestamp_millis,
    upper,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterflow.execution import materialize
from meterflow.functions.times import utc_time
from meterflow.paths import SharedPath
from meterflow.sources.file_tree import FileTree
from meterflow.sources.tables import SCHEMAS, create_empty_table

FileFilter = Callable[[DataFrame], DataFrame]

PAGE_PARTITION_COLUMNS = ("page_date", "station", "fetched_micros", "fetch_id")
_COUNTY_FILE_SCHEMA = """
    counties array<struct<id string, name string>>, counts array<struct<name string, count bigint>>
"""


def read_landed_folder(
    spark: SparkSession,
    root: str,
    feed: str,
    pattern: str = "*",
    choose: FileFilter | None = None,
) -> DataFrame:
    """Read the files under ``root`` whose names match the glob ``pattern``, one row per file.

    Returns the ``landed_files`` columns plus the raw ``content`` and its ``size_bytes``.
    ``origin`` is the file's parent folder relative to ``root``, and ``modified_at`` is in UTC.
    A file is opened only if it passes the ``choose`` filter and its content is used downstream.
    """
    tree = FileTree(spark, root)
    name_regex = spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()
    file_uri = concat(lit(f"{tree.root}/"), "path")
    metadata_columns = {
        "file_id": xxhash64(file_uri, timestamp_millis("millis")),
        "feed": lit(feed),
        "origin": regexp_replace("path", r"/?[^/]*\z", ""),
        "file_name": substring_index("path", "/", -1),
        "modified_at": utc_time(col("millis") * 1000),
    }
    listing = tree.files().withColumns(metadata_columns)
    listing = listing.filter(col("file_name").rlike(rf"(?s)\A(?:{name_regex})\z"))
    files = tree.with_content(materialize(choose(listing)) if choose else listing)
    return files.selectExpr(
        *metadata_columns, "string(content) AS body", "content", "size_bytes"
    )


def landed_files(
    spark: SparkSession,
    files: DataFrame | str,
    feed: str,
    choose: FileFilter | None = None,
) -> DataFrame:
    """Return ``landed_files`` rows from either a DataFrame or a folder path.

    ``choose`` filters the files by metadata and must not depend on their content.
    """
    if isinstance(files, str):
        return read_landed_folder(spark, files, feed, choose=choose)
    return choose(files) if choose else files


def read_county_file(spark: SparkSession, path: str, cooperative: str) -> DataFrame:
    """Read a cooperative's counties as ``code_lists`` rows from a JSON file of the form::

        {"counties": [{"id": 7001, "name": "Ash"}], "counts": [{"name": "Ash", "count": 4200}]}

    ``counties`` is in report order, and ``counts`` gives the meters served per county name.
    """
    config_df = spark.read.json(
        path, _COUNTY_FILE_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    counties = config_df.selectExpr("posexplode(counties) AS (place, county)", "counts")
    return counties.withColumn("parent_code", lit(cooperative)).selectExpr(
        "county.id AS code",
        "'county' AS list_name",
        "county.name AS description",
        "parent_code",
        "place + 1 AS sort_no",
        "try_element_at(map_from_entries(counts), county.name) AS served",
        "string(NULL) AS station",
    )


def read_weather_pages(
    spark: SparkSession,
    root: str,
    page_date: date,
    stations: Sequence[str] | None = None,
) -> DataFrame:
    """Read one day's fetched pages as ``weather_lines``, optionally filtered by station.

    Each download is a single text file in one of two partition layouts::

        page_date=2016-12-14/station=KABC/<any name>
        page_date=2016-12-14/station=KABC/fetched_micros=<Unix time>/fetch_id=<n>/<any name>

    The first uses the file's modification time as the fetch time. The second stores it in the
    path, so it is preserved when files are copied. Only the requested date partition is listed.
    Station matching is case-insensitive.
    """
    folder = SharedPath(spark, root) / f"page_date={page_date}"
    reader = spark.read.schema("value string, station string")
    pages = reader.text(str(folder), wholetext=True) if folder.exists() else None
    if pages is None or not pages.inputFiles():
        return create_empty_table(spark, StructType.fromDDL(SCHEMAS["weather_lines"]))
    if stations is not None:
        pages = pages.filter(
            upper("station").isin([station.upper() for station in stations])
        )
    if "fetch_id" not in pages.columns:
        pages = pages.selectExpr(
            "*",
            "unix_micros(_metadata.file_modification_time) AS fetched_micros",
            "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS fetch_id",
        )
    return pages.select(
        "*", posexplode(split("value", "\r?\n")).alias("place", "line")
    ).select(
        col("fetch_id").cast("bigint"),
        expr("place + 1 AS line_no"),
        expr("coalesce(station, '') AS station"),
        lit(page_date).alias("page_date"),
        utc_time(col("fetched_micros").cast("bigint")).alias("fetched_at"),
        "line",
    )
