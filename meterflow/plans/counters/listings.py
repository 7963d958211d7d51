"""Parse firewall chain counter listings.

Each listing is a single row and is parsed within that row, which preserves line order without a
sort or shuffle. Example listing::

    Chain FORWARD (policy ACCEPT 12 packets, 3400 bytes)
     pkts  bytes target prot opt in out source     destination
        7    700 ACCEPT all  --  *  *   192.0.2.9  0.0.0.0/0
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from meterflow.execution import materialize, ensure_parallelism
from meterflow.functions.evaluation import evaluate_once
from meterflow.functions.times import format_log_timestamp
from meterflow.sources.landing import landed_files
from meterflow.sources.text_files import write_lines_by
from meterflow.sources.warehouse import TableSpec, Warehouse

FEED = "counters"
LISTING_COLUMNS = ["file_id", "origin", "captured_at"]

# The firewall chain for routed traffic, and the target of rules that allow traffic.
DEFAULT_CHAIN = "FORWARD"
COUNTED_TARGET = "ACCEPT"

_COUNTER_PATTERN = r"(\d{1,18})(?!\S)"
_TOKEN_PATTERN = r"(?:\s++\S++)"
# Rules start with packet and byte counts; tokens 7 and 8 (zero-based) are source and destination.
_RULE_PATTERN = rf"\A\s*+{_COUNTER_PATTERN}\s++{_COUNTER_PATTERN}{_TOKEN_PATTERN}{{7}}"
# Header tokens 4 and 6 are the packet and byte counts.
_HEADER_PATTERN = rf"\A\S++{_TOKEN_PATTERN}{{3}}\s++{_COUNTER_PATTERN}{_TOKEN_PATTERN}\s++{_COUNTER_PATTERN}"

PAIR_COUNTERS = TableSpec(
    "pair_counters",
    """file_id bigint, origin string, captured_at timestamp_ntz, source_ip string,
    destination_ip string, packet_count bigint, byte_count bigint""",
    month_of="captured_at",
)
RULE_QUARANTINE = TableSpec(
    "counter_quarantine",
    """file_id bigint, origin string, captured_at timestamp_ntz, line_no int, line string,
    reason string""",
)


def _split_listings(files: DataFrame) -> DataFrame:
    lines = split(coalesce("body", lit("")), "\n")
    return ensure_parallelism(files).select(
        "file_id",
        "origin",
        col("modified_at").alias("captured_at"),
        lines.alias("lines"),
    )


def _is_header(line: Column, chain: str) -> Column:
    return line.startswith(f"Chain {chain}")


def _is_rule(line: Column, chain: str) -> Column:
    return line.contains(COUNTED_TARGET) & ~_is_header(line, chain)


def _with_pair_counters(listings: DataFrame, chain: str) -> DataFrame:
    """Add ``pairs``: the last valid rule per address pair, sorted lexicographically by pair.

    Deduplicates by sorting on pair and position, then keeping each rule that is not followed by
    another for the same pair.
    """
    valid_rules = F.filter(
        "lines", lambda line: _is_rule(line, chain) & line.rlike(_RULE_PATTERN)
    )
    tokens = transform(
        valid_rules, lambda line: regexp_extract_all(line, lit(r"\S++"), 0)
    )
    sort_expr = """sort_array(transform(tokens, (token, place) -> struct(
        token[7] || ',' || token[8] AS pair, token[7] AS source_ip, place,
        token[8] AS destination_ip, bigint(token[0]) AS packet_count,
        bigint(token[1]) AS byte_count)))"""
    dedup_expr = """filter(rules, (rule, i) -> NOT (
        rule.pair <=> get(rules, i + 1).pair AND rule.source_ip <=> get(rules, i + 1).source_ip))"""
    return (
        listings.withColumn("tokens", tokens)
        .select("*", evaluate_once(expr(sort_expr)).alias("rules"))
        .withColumn("pairs", expr(dedup_expr))
    )


def pair_counters(files: DataFrame, chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Return the cumulative packet and byte counters per listing and address pair."""
    pairs = _with_pair_counters(_split_listings(files), chain).selectExpr(
        *LISTING_COLUMNS, "inline_outer(pairs)"
    )
    return pairs.filter("pair IS NOT NULL").drop("pair", "place")


def get_rejected_rules(files: DataFrame, chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Return malformed rule lines with reason ``cut_off`` or ``bad_counter`` (e.g. ``12K``)."""
    line = col("line")
    has_all_tokens = regexp_count(line, lit(r"\S++")) >= 9
    return (
        _split_listings(files)
        .selectExpr(*LISTING_COLUMNS, "posexplode_outer(lines) AS (place, line)")
        .filter(_is_rule(line, chain) & ~line.rlike(_RULE_PATTERN))
        .selectExpr(*LISTING_COLUMNS, "place + 1 AS line_no", "line")
        .withColumn("reason", when(has_all_tokens, "bad_counter").otherwise("cut_off"))
    )


def build_log_lines(files: DataFrame, chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Build one time-series ``line`` per listing: timestamp, chain totals and per-pair counters."""
    headers = F.filter(
        "lines", lambda line: _is_header(line, chain) & line.rlike(_HEADER_PATTERN)
    )

    def extract_total(group: int) -> Column:
        return coalesce(
            regexp_extract("header", _HEADER_PATTERN, group).cast("bigint"), lit(0)
        )

    pair_fields = expr(
        "transform(pairs, p -> concat_ws(',', p.pair, p.packet_count, p.byte_count))"
    )
    line = concat_ws(
        ",",
        format_log_timestamp("captured_at"),
        "chain_packets",
        "chain_bytes",
        pair_fields,
    )
    return (
        _with_pair_counters(_split_listings(files), chain)
        .withColumn("header", try_element_at(headers, lit(-1)))
        .withColumns(
            {"chain_packets": extract_total(1), "chain_bytes": extract_total(2)}
        )
        .withColumns({"line": line, "pairs": size("pairs")})
        .selectExpr(*LISTING_COLUMNS, "chain_packets", "chain_bytes", "pairs", "line")
    )


def quarantine_rules(
    files: DataFrame, warehouse: Warehouse, chain: str = DEFAULT_CHAIN
) -> None:
    """Append rejected rule lines to the quarantine table, skipping listings already in it."""
    rejects = materialize(get_rejected_rules(files, chain))
    warehouse.table(RULE_QUARANTINE).append_absent(rejects, ["file_id"], "captured_at")


def load_listings(
    files: DataFrame | str, warehouse: Warehouse, chain: str = DEFAULT_CHAIN
) -> None:
    """Incrementally load pair counters from new listings and quarantine malformed rules."""
    table = warehouse.table(PAIR_COUNTERS)

    def filter_new_files(file_metadata: DataFrame) -> DataFrame:
        captures = file_metadata.withColumn("captured_at", col("modified_at"))
        return table.unseen(captures, ["file_id"], "captured_at")

    new_files = landed_files(warehouse.spark, files, FEED, filter_new_files)
    # Write the counters last: once they are stored, later runs skip the listing.
    quarantine_rules(new_files, warehouse, chain)
    table.append(pair_counters(new_files, chain))


def export_log(
    spark: SparkSession, files: DataFrame | str, path: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Write log lines to a new folder, partitioned by host and sorted by time, and return them.

    ``files`` is a DataFrame of landed files, or a folder of listings with a subfolder per host.
    """
    lines = materialize(build_log_lines(landed_files(spark, files, FEED), chain))
    write_lines_by(lines, path, ["origin"], ["captured_at", "file_id"])
    return lines
