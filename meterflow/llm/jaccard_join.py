"""Exact Jaccard similarity join on word shingles (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, two similar sets must share a token in their prefixes.
Texts are joined on these prefix tokens, candidates are pruned by the length, positional and suffix
filters, and each remaining pair is verified once. Exact duplicates are treated as a single text.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, struct

from meterflow.llm.batches import chunked_arrow_udf
from meterflow.llm.frames import (
    store,
    materialize_with_cleanup,
    unnest_columns,
    join_results_by_digest,
)
from meterflow.llm.shingle_sets import (
    SHINGLE_SETS_SCHEMA,
    build_ordered_sets,
    overlaps,
    hash_shingles,
)
from meterflow.llm.tally import (
    SizingConfig,
    deduplicate_texts,
    map_blocks_with_shared_keys,
)
from meterflow.operators.graphs import connected_components
from meterflow.operators.joins import lookup_join
from meterflow.operators.merge import first_per_key

# Length and positional filters: neither set may exceed the other's maximum match size (`reach`).
POSITIONAL_FILTER = "a.size <= b.reach AND b.size <= a.reach"


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    A document's shingles are its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter
    document forms a single shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``. Pairs already known to be connected are not verified, so the cost of a large
    near-duplicate cluster is roughly linear in its size rather than quadratic.

    Texts that are null or contain no words match nothing. Rows with a null id are matched normally,
    and a component containing only such rows has a null id. Every row is retained and matched on
    its own text. Other columns pass through unless an output column has the same name.
    """
    joined_df = join_results_by_digest(
        docs, _cluster_texts(docs, width, _threshold_to_fraction(threshold), sizing)
    )
    component_sql = "if(size > 0, component_id, bigint(row.doc_id)) AS component_id"
    return unnest_columns(
        joined_df, struct(col("size").alias("n_shingles"), expr(component_sql))
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Deduplicate each :func:`similarity_classes` component to one row with the smallest id.

    Texts with no words are not clustered and are all retained. Ties on id are broken by the
    smallest text digest.
    """
    joined_df = join_results_by_digest(
        docs, _cluster_texts(docs, width, _threshold_to_fraction(threshold), sizing)
    )
    candidates_df = joined_df.filter("size = 0 OR bigint(row.doc_id) <=> component_id")
    is_singleton = expr("size = 0 OR documents = 1")
    deduplicated_df = first_per_key(
        candidates_df.filter(~is_singleton), ["class"], ["digest"]
    )
    return (
        candidates_df.filter(is_singleton).unionByName(deduplicated_df).select("row.*")
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``left_id, right_id, similarity``.

    Each text is represented by its smallest ``doc_id``. The output is quadratic in the size of a
    near-duplicate cluster; use :func:`similarity_classes` if only cluster membership is needed.
    """
    ratio = _threshold_to_fraction(threshold)

    def find_pairs() -> DataFrame:
        return _find_all_links(
            _build_shingle_sets(docs, width, ratio, sizing), ratio
        ).selectExpr(
            "sort_array(array(a_id, b_id))[0] AS left_id",
            "greatest(a_id, b_id) AS right_id",
            "overlap / (a_size + b_size - overlap) AS similarity",
        )

    return materialize_with_cleanup(docs.sparkSession, find_pairs)


def count_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Add ``n_links``, the number of other rows each document matches, including exact duplicates.

    Exact duplicates are counted without generating pairs, but near duplicates cost as much as in
    :func:`similar_pairs`. Texts that are null or contain no words match nothing. Every row is
    retained regardless of id. Other columns pass through unless they are named ``n_links``.
    """
    ratio = _threshold_to_fraction(threshold)

    def count_per_text() -> DataFrame:
        sets_df = _build_shingle_sets(docs, width, ratio, sizing)
        match_counts_df = (
            _find_all_links(sets_df, ratio)
            .selectExpr("stack(2, a, b, b, a) AS (text_id, partner)")
            .join(sets_df.selectExpr("text_id AS partner", "copies"), "partner")
            .groupBy("text_id")
            .agg(F.sum("copies").alias("others"))
        )
        n_links_sql = "if(size > 0, copies - 1 + coalesce(others, 0), 0) AS n_links"
        return sets_df.join(match_counts_df, "text_id", "left").selectExpr(
            "digest", n_links_sql
        )

    joined_df = join_results_by_digest(
        docs, materialize_with_cleanup(docs.sparkSession, count_per_text)
    )
    return unnest_columns(joined_df, struct("n_links"))


def _find_all_links(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    postings_df = _build_prefix_postings(sets_df, threshold).withColumn(
        "class", col("text_id")
    )
    return _verify_pairs(_pair_across_classes(postings_df), sets_df, threshold)


def _threshold_to_fraction(threshold: float) -> Fraction:
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return ratio


def _build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, sizing: SizingConfig
) -> DataFrame:
    def order_shingles() -> DataFrame:
        return map_blocks_with_shared_keys(
            deduplicate_texts(docs, sizing),
            lambda batch: (hash_shingles(batch["text"], width)[0], 1, 1),
            lambda block, shared_keys: build_ordered_sets(
                block, shared_keys, width, threshold
            ),
            SHINGLE_SETS_SCHEMA,
            sizing,
        )

    return materialize_with_cleanup(docs.sparkSession, order_shingles)


def _cluster_texts(
    docs: DataFrame, width: int, threshold: Fraction, sizing: SizingConfig
) -> DataFrame:
    """Cluster texts, returning ``digest, size, class, component_id, documents`` for each.

    The first pass compares each text with up to two representative texts, which connects most
    clusters. The second verifies all pairs that pass the filters and are not yet connected, so no
    match that would merge two clusters is missed.
    """

    def build_clusters() -> DataFrame:
        sets_df = _build_shingle_sets(docs, width, threshold, sizing)
        seed_pairs_df = store(
            _pair_with_leaders(_build_prefix_postings(sets_df, threshold))
        )
        components_df = connected_components(
            _verify_pairs(seed_pairs_df, sets_df, threshold).select("a", "b")
        )
        texts_df = sets_df.drop("tokens").withColumn("class", col("text_id"))
        texts_df = store(_relabel(texts_df, "class", components_df))

        pairs_df = _pair_across_classes(_build_prefix_postings(texts_df, threshold))
        matches_df = _verify_pairs(
            pairs_df.join(seed_pairs_df, ["a", "b"], "left_anti"), sets_df, threshold
        )
        edges_df = matches_df.selectExpr("classes[0] AS a", "classes[1] AS b")
        texts_df = _relabel(
            texts_df.drop("prefix"), "class", connected_components(edges_df)
        )
        clusters_df = texts_df.groupBy("class").agg(
            F.min("first_id").alias("component_id"), F.sum("copies").alias("documents")
        )
        return lookup_join(
            texts_df.select("digest", "size", "class"), clusters_df, ["class"]
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def _relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df.withColumnRenamed("node", column), column, "left")
    return joined_df.withColumn(column, coalesce("component", column)).drop("component")


def _build_prefix_postings(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per text and prefix token, with the previous token and the ``reach``.

    ``reach`` is the size of the largest set the text can match, assuming this is their first
    shared token and all subsequent tokens match.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    remaining_sql = (
        f"(size * {numer} + {denom - 1}) DIV {denom} + size(prefix) - 1 - pos"
    )
    return sets_df.selectExpr("*", "posexplode(prefix)").selectExpr(
        *(
            f"`{name}`"
            for name in ("text_id", "size", "class")
            if name in sets_df.columns
        ),
        "col AS token",
        "get(prefix, pos - 1) AS previous",
        f"({remaining_sql}) * {numer + denom} DIV {numer} - size AS reach",
    )


def _pair_with_leaders(postings_df: DataFrame) -> DataFrame:
    """Pair each text with the leaders of its least and most frequent prefix tokens.

    A token's leader is its representative text: the one in which the token sorts earliest, and
    which therefore has the least unique content.
    """
    centrality = struct(expr("reach / size"), "text_id", "size", "reach")
    leaders_df = postings_df.groupBy("token").agg(
        F.max(centrality).alias("b"), count("*").alias("n")
    )
    candidates_df = lookup_join(
        postings_df, leaders_df.filter("n > 1"), ["token"], "inner"
    ).alias("a")
    frequency_key = struct("n", "b.text_id")
    return (
        candidates_df.filter(f"a.text_id <> b.text_id AND {POSITIONAL_FILTER}")
        .groupBy("text_id")
        .agg(array(F.min(frequency_key), F.max(frequency_key)).alias("leaders"))
        .select("text_id", explode("leaders.text_id").alias("leader"))
        .selectExpr("least(text_id, leader) AS a", "greatest(text_id, leader) AS b")
        .distinct()
    )


def _pair_across_classes(postings_df: DataFrame) -> DataFrame:
    """Return distinct pairs ``a, b`` from different ``classes`` that pass the filters on a token.

    Postings are grouped by token, cluster and set size, and the groups are matched first on their
    maximum ``reach``. Texts in the same cluster are therefore never paired, and a large cluster is
    expanded only for the set sizes that another cluster can match. The smaller set in a pair must
    have ``reach >= size``, which holds only for the leading tokens of its prefix.
    """
    group_keys = ["token", "class", "size"]
    tokens_df = postings_df.groupBy("token").agg(
        expr("min(class) < max(class) AS are_several")
    )
    members_df = store(
        lookup_join(
            postings_df, tokens_df.filter("are_several"), ["token"], "left_semi"
        )
    )
    bounds_df = members_df.groupBy(group_keys).agg(F.max("reach").alias("reach"))
    group_pairs_df = (
        bounds_df.filter("reach >= size")
        .alias("a")
        .join(bounds_df.alias("b"), "token")
        .filter(f"a.class <> b.class AND a.size <= b.size AND {POSITIONAL_FILTER}")
        .selectExpr(
            "token", "a.class", "a.size", "b.class AS rival", "b.size AS rival_size"
        )
    )
    smaller_sets_df = members_df.join(group_pairs_df, group_keys).filter(
        "reach >= rival_size"
    )
    # Skip pairs with the same previous token, since they were already generated for that token.
    join_condition = """a.token = b.token AND rival = b.class AND rival_size = b.size AND a.size <= b.reach
        AND (a.size, a.text_id) < (b.size, b.text_id) AND (a.previous = b.previous) IS NOT TRUE"""
    return (
        smaller_sets_df.alias("a")
        .join(members_df.alias("b"), expr(join_condition))
        .selectExpr(
            "least(a.text_id, b.text_id) AS a",
            "greatest(a.text_id, b.text_id) AS b",
            "array(a.class, b.class) AS classes",
        )
        .distinct()
    )


def _verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that meet the threshold, with their ``overlap`` and each side's id and size."""
    for side in "ab":
        columns = f"text_id AS {side}", f"first_id AS {side}_id", f"size AS {side}_size"
        side_df = sets_df.filter("length(tokens) > 0").selectExpr(
            *columns, f"tokens AS {side}_tokens"
        )
        pairs_df = pairs_df.join(side_df, side)
    numer = threshold.numerator
    divisor = threshold.numerator + threshold.denominator
    min_overlap = expr(f"((a_size + b_size) * {numer} + {divisor - 1}) DIV {divisor}")
    overlap = chunked_arrow_udf(overlaps, "long")("a_tokens", "b_tokens", min_overlap)
    overlaps_df = pairs_df.withColumn("overlap", overlap).drop("a_tokens", "b_tokens")
    return overlaps_df.filter("overlap IS NOT NULL")
