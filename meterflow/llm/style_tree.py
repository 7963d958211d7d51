"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node's importance is based on how much its style
and text vary across pages, both measured as entropy. Boilerplate branches score low and are
removed from every page. Semantic markup and link density handle the cases that repetition cannot
detect: rotating ads, reader comments and hosts with a single page.

The tree is a table with one row per node, built by partial aggregation so that large hosts do not
cause skew. Pruning runs once per distinct page layout rather than once per page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    ln,
    lower,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
)

from meterflow.llm.batches import chunked_arrow_udf
from meterflow.llm.dom import hash_text, parse_page
from meterflow.llm.frames import (
    nest_columns,
    store,
    materialize_with_cleanup,
    text_or_empty,
    unnest_columns,
)
from meterflow.llm.pruning import TreeNode, classify_content_nodes
from meterflow.operators.joins import lookup_join

STYLE, CONTENT, MEMBER = range(3)
PAGE_BATCH_SIZE = 2000
# Each fact row pairs a node with a ``value``: a style, a text hash or a layout containing the node.
FACT_FIELDS = (
    "kind node value pages elements linked_chars chars place parent label role".split()
)
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column with the main content blocks of each page's ``html``, joined by spaces.

    Pages are grouped into sites by the host of ``url``; pages without a host count as one site. A
    branch is pruned if its importance is below ``threshold`` times that of the page's main block,
    so an article is retained even when every page of a site is a duplicate of it.

    Null or empty HTML yields empty text. All rows are preserved, including duplicates, and other
    columns pass through unless their name collides with an output column.
    """
    html = text_or_empty("html")
    site = lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1))

    def build_content_masks() -> DataFrame:
        source_df = pages.select(html.alias("html"), site.alias("site"))
        facts_df = store(
            source_df.mapInArrow(
                _extract_facts, ", ".join(f"{name} long" for name in FACT_FIELDS)
            )
        )
        return _prune(facts_df, build_style_tree(facts_df), threshold)

    masks_df = materialize_with_cleanup(pages.sparkSession, build_content_masks)
    parse_udf = chunked_arrow_udf(
        _parse_blocks, "layout long, blocks array<struct<node int, text string>>"
    )
    parsed_df = nest_columns(pages, page=parse_udf(html, site)).select("row", "page.*")
    text_expr = (
        "array_join(filter(blocks, block -> kept[block.node]).text, ' ') AS text"
    )
    return unnest_columns(
        parsed_df.join(masks_df, "layout", "left"), struct(expr(text_expr))
    )


def build_style_tree(facts_df: DataFrame) -> DataFrame:
    """Compute each node's mean sizes per page and its presentation and content scores (0 to 1).

    The presentation score is the entropy of the node's styles. The content score is 1 minus the
    mean entropy of its texts' distribution across pages. Both use the page count as the log base.
    """

    def sum_for_kind(kind: int, value_expr: str) -> Column:
        return expr(f"coalesce(sum(if(kind = {kind}, {value_expr}, NULL)), 0)")

    sums = (
        F.sum(name).alias(name)
        for name in ["pages", "elements", "linked_chars", "chars"]
    )
    totals_df = (
        facts_df.filter(col("kind") != MEMBER)
        .groupBy("node", "kind", "value")
        .agg(*sums)
    )
    page_count = sum_for_kind(STYLE, "pages")
    char_count = sum_for_kind(CONTENT, "chars")

    def entropy_score(kind: int, weight_col: str) -> Column:
        max_weighted_sum = sum_for_kind(kind, weight_col) * ln(page_count)
        redundancy = try_divide(
            sum_for_kind(kind, f"{weight_col} * ln(pages)"), max_weighted_sum
        )
        return greatest(1 - coalesce(redundancy, lit(0.0)), lit(0.0))

    return totals_df.groupBy("node").agg(
        sum_for_kind(STYLE, "1").alias("styles"),
        (sum_for_kind(STYLE, "elements") / page_count).alias("elements"),
        (char_count / page_count).alias("chars"),
        (sum_for_kind(STYLE, "linked_chars") / page_count).alias("linked_chars"),
        entropy_score(STYLE, "pages").alias("presentation"),
        entropy_score(CONTENT, "chars").alias("content"),
    )


def _prune(facts_df: DataFrame, tree_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``layout`` with a ``kept`` mask of the nodes whose text is retained."""

    def classify_nodes(layouts: pa.Array) -> pa.Array:
        trees = ([TreeNode(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            [classify_content_nodes(nodes, threshold) for nodes in trees],
            pa.list_(pa.bool_()),
        )

    layout_nodes_df = facts_df.filter(col("kind") == MEMBER).selectExpr(
        "value AS layout", "node", "place", "parent", "label", "role"
    )
    sorted_nodes = sort_array(collect_list(struct(*TreeNode._fields)))
    return (
        lookup_join(layout_nodes_df.distinct(), tree_df, ["node"])
        .groupBy("layout")
        .agg(sorted_nodes.alias("nodes"))
        .select(
            "layout", arrow_udf(classify_nodes, "array<boolean>")("nodes").alias("kept")
        )
    )


def _extract_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64()) for name in FACT_FIELDS])
    for batch in batches:
        for start in range(0, len(batch), PAGE_BATCH_SIZE):
            facts = list(_aggregate_batch_facts(batch.slice(start, PAGE_BATCH_SIZE)))
            yield pa.RecordBatch.from_pylist(facts, schema)


def _aggregate_batch_facts(batch: pa.RecordBatch) -> Iterator[dict]:
    layouts = {}
    style_totals = {}
    text_counts = Counter()
    for html, site in zip(*batch.columns):
        page = parse_page(html.as_py(), site.as_py())
        layouts.setdefault(page.layout, page.nodes)
        text_counts.update(
            {(page.nodes[n].key, hash_text(text), len(text)) for n, text in page.blocks}
        )
        for node in page.nodes:
            sums = style_totals.setdefault((node.key, node.style), [0, 0, 0])
            sums[:] = sums[0] + 1, sums[1] + node.elements, sums[2] + node.linked_chars
    for (key, style), (pages, elements, linked_chars) in style_totals.items():
        sizes = {"pages": pages, "elements": elements, "linked_chars": linked_chars}
        yield {"kind": STYLE, "node": key, "value": style, **sizes}
    for (key, text_hash, chars), pages in text_counts.items():
        yield {
            "kind": CONTENT,
            "node": key,
            "value": text_hash,
            "pages": pages,
            "chars": pages * chars,
        }
    for layout, nodes in layouts.items():
        for position, node in enumerate(nodes):
            node_fields = {
                "place": position,
                "parent": node.parent,
                "label": node.label,
                "role": node.role,
            }
            yield {"kind": MEMBER, "node": node.key, "value": layout, **node_fields}


def _parse_blocks(htmls: pa.Array, sites: pa.Array) -> pa.Array:
    block_type = pa.struct([("node", pa.int32()), ("text", pa.string())])
    pages = map(parse_page, htmls.to_pylist(), sites.to_pylist())
    page_type = pa.struct([("layout", pa.int64()), ("blocks", pa.list_(block_type))])
    return pa.array([(page.layout, page.blocks) for page in pages], page_type)
