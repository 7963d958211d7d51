"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010) in Spark SQL.

A document is a bag of lowercased words weighted by term frequency. Each fingerprint slot samples a
word and a quantized level of its weight, so that two documents match in that slot with probability
equal to their weighted Jaccard similarity, ``sum(min) / sum(max)`` of the weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    length,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

SLOT_DIGITS = 6


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), slots: int = 64
) -> DataFrame:
    """Return one row per value of ``keys`` with a hexadecimal ``fingerprint`` of its ``text``.

    Words are counted within each row and sampled in a partial aggregate, so only aggregated slots
    are shuffled. No shuffle is needed if the input is already partitioned by a subset of the keys.

    Texts that are null or contain no words share one fingerprint, distinct from all others. Null
    keys form their own group. Rows with equal keys are treated as one document using each word's
    maximum count, so duplicate rows do not affect the result. Other columns are ignored.
    """
    key_aliases = {key: f"key{index}" for index, key in enumerate(keys)}
    terms_df = _weighted_terms(
        docs.select(
            *(col(key).alias(alias) for key, alias in key_aliases.items()), "text"
        )
    )
    slot_minimums = (expr(f"min({_sample_value_sql(slot)})") for slot in range(slots))
    # The value depends only on the sampled word and level, so its hash identifies the sample.
    hex_sql = (
        f"right(lower(hex(xxhash64(float(value)) | {16**SLOT_DIGITS})), {SLOT_DIGITS})"
    )
    return (
        terms_df.groupBy(*key_aliases.values())
        .agg(array(*slot_minimums).alias("lowest"))
        .select(
            *(col(alias).alias(key) for key, alias in key_aliases.items()),
            expr(
                f"array_join(transform(lowest, value -> {hex_sql}), '') AS fingerprint"
            ),
        )
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint slots."""
    slot_pattern = lit(f".{{{SLOT_DIGITS}}}")
    slots = [regexp_extract_all(side, slot_pattern, 0) for side in (left, right)]
    matches = F.filter(zip_with(*slots, lambda a, b: a == b), lambda is_match: is_match)
    return size(matches) / (length(left) / SLOT_DIGITS)


def _weighted_terms(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct word, with its hash ``term`` and count ``weight``.

    A weight of 1 is encoded as null. Both columns are null for a text with no words.
    """
    keys = docs.columns[:-1]
    words_sql = r"array_remove(split(lower(text), r'[ \t-\r]+'), '')"
    run_starts_sql = (
        "transform(terms, (term, i) -> if(term <=> get(terms, i - 1), NULL, i))"
    )
    return (
        docs.selectExpr(
            *keys,
            f"sort_array(transform({words_sql}, word -> xxhash64(word))) AS terms",
        )
        .selectExpr("*", f"array_compact({run_starts_sql}) AS firsts")
        .selectExpr("*", "posexplode_outer(firsts) AS (run, first)")
        .selectExpr(
            *keys,
            "get(terms, first) AS term",
            "nullif(coalesce(get(firsts, run + 1), size(terms)) - first, 1) AS weight",
        )
    )


def _sample_value_sql(slot: int) -> str:
    """Build the SQL for ``1 - exp(-a)``. The term with the lowest ``a`` is the slot's sample.

    The method draws r and c from Gamma(2, 1) and a uniform beta for each term. The term's level is
    ``t = floor(ln(weight) / r + beta)``, and ``a = c * exp(-r * (t - beta + 1))``.

    Here they are derived, with the same joint distribution, from three exponential variables:
    ``c = e0 + e1``, ``r = e2 + ln(c / e0)`` and ``beta = e2 / r``. Then ``a = e0 * exp(-r * t)``,
    and a term of weight 1 (the common case) needs only the uniform draw used to generate ``e0``.
    """
    u0, u1, u2 = (
        f"((shiftrightunsigned(xxhash64({3 * slot + draw}, term), 12) + 0.5D) * {2.0**-52}D)"
        for draw in range(3)
    )
    e0 = f"-ln(1 - {u0} + 0 * weight)"
    r = f"ln((1 + 1 / {e0} * -ln({u1} + 0 * weight)) / {u2})"
    level = f"floor(ln(weight / {u2}) / {r})"
    return f"least({u0}, 1 - exp(-({e0}) * exp(-{r} * {level})))"
