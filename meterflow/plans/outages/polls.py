"""Parse outage feed polls and validate them against the county configuration.

Each poll remains a single row, with its counties in an array. The configuration is a small code
list that can be broadcast, so summarizing and publishing need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from meterflow.execution import ensure_parallelism
from meterflow.functions.evaluation import evaluate_once
from meterflow.operators.joins import broadcast_if_small
from meterflow.sources.tables import get_code_list

FEED = "outage"
POLL_COLUMNS = ["file_id", "origin", "polled_at"]
TOTAL_ID = "TOTAL"

# Spark coerces any JSON value into a string field, making 5 and "5" indistinguishable. Before
# parsing, every JSON string (key or value) is prefixed with "s", which no other value starts with.
POLL_SCHEMA = "sAreas array<struct<sCounty string, sCount string>>"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Spark also parses an unquoted -0 as 0, so it is first rewritten to -1 to keep the count invalid.
_NEGATIVE_ZERO_PATTERN = (
    rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"-]++|-(?!0[\s,}}]))*+)-0'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_json_body(*fields: str) -> Column:
    """Parse ``body`` as JSON, appending a sentinel document to detect trailing content.

    Spark stops at the end of the first JSON value and ignores the rest. The sentinel, a hash of
    the body, is parsed as the second document only if the body was exactly one value.
    """
    sanitized = regexp_replace("body", _NEGATIVE_ZERO_PATTERN, "$1-1")
    prefixed = regexp_replace(sanitized, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    sentinel = expr("""concat(',{"seal":"', xxhash64(body), '"}]}')""")
    schema = f"documents array<struct<{', '.join([*fields, 'seal string'])}>>, corrupt string"
    return from_json(
        concat(lit('{"documents":['), prefixed, sentinel), schema, _STRICT_JSON_OPTIONS
    )


def _is_valid_json(parsed_col: str) -> str:
    return f"""({parsed_col}.corrupt IS NULL AND get({parsed_col}.documents, 0) IS NOT NULL
                AND get({parsed_col}.documents, 1).seal <=> string(xxhash64(body)))"""


def get_county_config(code_lists: DataFrame) -> DataFrame:
    """Return one row per cooperative (``origin``) with ``configured`` counties in report order."""
    county_sql = """struct(sort_no IS NULL AS unsorted, sort_no, code, description,
                       coalesce(served, 0) AS served)"""
    return broadcast_if_small(
        get_code_list(code_lists, "county")
        .groupBy(expr("parent_code AS origin"))
        .agg(expr(f"sort_array(collect_list({county_sql})) AS configured"))
    )


def get_county_stations(code_lists: DataFrame) -> DataFrame:
    """Return a lookup table from ``county_id`` to weather ``station``."""
    counties = get_code_list(code_lists, "county")
    return broadcast_if_small(counties.selectExpr("code AS county_id", "station"))


def validate_polls(files: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Parse and validate each poll, producing its county counts or a rejection reason.

    Returns ``POLL_COLUMNS``, ``body``, the entry ``names``, and ``counties``: an array of
    ``county_id, county, meters_out, meters_served``. The last entry for each county is used, and
    counties with no entry default to 0 meters out. ``reason`` is null if the poll is accepted.
    """
    entries_sql = """reverse(transform(areas, area -> struct(
        IF(startswith(area.sCounty, 's'), substring(area.sCounty, 2), NULL) AS name,
        try_cast(regexp_extract(area.sCount, r'\\As?([0-9]{1,9})\\z') AS bigint) AS count)))"""
    counties_sql = """transform(configured, county -> struct(
        county.code AS county_id,
        county.description AS county,
        coalesce(get(filter(entries, entry -> entry.name = county.description), 0),
                 struct(county.description AS name, 0L AS count)).count AS meters_out,
        county.served AS meters_served))"""
    reason_sql = f"""CASE WHEN configured IS NULL THEN 'unknown_origin'
                      WHEN NOT is_read AND NOT {_is_valid_json("skimmed")} THEN 'bad_json'
                      WHEN NOT is_read OR exists(areas, area -> area IS NULL) THEN 'bad_areas'
                      WHEN exists(counties, county -> county.meters_out IS NULL) THEN 'bad_count'
                 END"""
    return (
        ensure_parallelism(
            files.selectExpr("file_id", "origin", "modified_at AS polled_at", "body")
        )
        .join(get_county_config(code_lists), "origin", "left")
        .select("*", evaluate_once(_parse_json_body(POLL_SCHEMA)).alias("parsed"))
        .withColumn("is_read", expr(_is_valid_json("parsed")))
        .withColumn("areas", expr("get(parsed.documents, 0).sAreas"))
        .select(
            "*",
            evaluate_once(when(~col("is_read"), _parse_json_body())).alias("skimmed"),
        )
        .select("*", evaluate_once(expr(entries_sql)).alias("entries"))
        .select("*", evaluate_once(expr(counties_sql)).alias("counties"))
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            *POLL_COLUMNS, "body", "entries.name AS names", "counties", "reason"
        )
    )


def filter_accepted(polls: DataFrame) -> DataFrame:
    return polls.filter("reason IS NULL").drop("body", "reason")


def filter_rejected(polls: DataFrame) -> DataFrame:
    return polls.filter("reason IS NOT NULL").select(*POLL_COLUMNS, "reason", "body")


def sum_over_counties(measure: str) -> Column:
    """Sum ``meters_out`` or ``meters_served`` over a poll's counties."""
    return expr(f"aggregate(counties.{measure}, 0L, (total, value) -> total + value)")


def county_rows(polls: DataFrame) -> DataFrame:
    """Explode accepted polls to one row per poll and configured county."""
    return filter_accepted(polls).selectExpr(*POLL_COLUMNS, "inline(counties)")


def build_summary_rows(polls: DataFrame) -> DataFrame:
    """Return the county rows plus a total row for each accepted poll."""
    total_row = struct(
        lit(TOTAL_ID).alias("county_id"),
        expr("string(NULL) AS county"),
        sum_over_counties("meters_out").alias("meters_out"),
        sum_over_counties("meters_served").alias("meters_served"),
    )
    return filter_accepted(polls).select(
        *POLL_COLUMNS, inline(array_append("counties", total_row))
    )


def find_unknown_counties(polls: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Find names in accepted polls that match no configured county, and suggest a likely match."""
    county_lookup = (
        get_code_list(code_lists, "county")
        .groupBy(
            expr("parent_code AS origin"),
            expr("trim(lower(description)) AS plain_name"),
        )
        .agg(expr("min(code) AS likely_county_id"))
    )
    return (
        filter_accepted(polls)
        .selectExpr("*", "explode(array_except(names, counties.county)) AS county")
        .filter("county IS NOT NULL")
        .groupBy("origin", "county")
        .agg(
            expr("count(*) AS polls"),
            expr("min(polled_at) AS first_seen"),
            expr("max(polled_at) AS last_seen"),
        )
        .selectExpr("*", "trim(lower(county)) AS plain_name")
        .join(broadcast_if_small(county_lookup), ["origin", "plain_name"], "left")
        .drop("plain_name")
    )
