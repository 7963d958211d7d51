"""Replace personal identifiers with format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values therefore map to the same pseudonym
across the corpus without a shuffle or a lookup table, and distinct values remain distinct.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8, when

from meterflow.llm.batches import chunked_arrow_udf
from meterflow.llm.feistel import Permutation
from meterflow.llm.frames import nest_columns, unnest_columns
from meterflow.llm.identifiers import FORMATS, IdentifierFormat

REPLACED_SCHEMA = "array<struct<kind string, start long, end long>>"
# Every identifier contains a digit or "@", so texts without one need not leave the JVM.
PREFILTER_PATTERN = "[0-9@]"


class _IdentifierMatch(NamedTuple):
    start: int
    end: int
    pseudonym: str


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(FORMATS),
    inverse: bool = False,
) -> DataFrame:
    """Replace the identifiers in ``text`` and add ``replaced`` with their kinds and new offsets.

    Card and account numbers keep a valid check digit, dates remain valid dates from 1900 to 2099,
    and separators are preserved. Matches that fail validation are left unchanged. Keep ``key``
    secret: with ``inverse`` it recovers the original values, apart from some date formatting.

    Null text stays null, with no replacements. Rows are processed independently, and other columns
    pass through unless their names collide with an output column.
    """
    if unknown := set(kinds) - FORMATS.keys():
        raise ValueError(f"Unknown kinds of identifier: {sorted(unknown)}")
    permutation = Permutation(key, inverse)
    formats = {kind: fmt for kind, fmt in FORMATS.items() if kind in kinds}
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    result_type = pa.struct([("text", pa.string()), ("replaced", pa.list_(span_type))])

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        results = (
            text and _replace_identifiers(text, formats, permutation)
            for text in texts.to_pylist()
        )
        return pa.array([result or None for result in results], result_type)

    candidate_text = when(col("text").rlike(PREFILTER_PATTERN), make_valid_utf8("text"))
    pseudonymise_udf = chunked_arrow_udf(
        pseudonymise_batch, f"text string, replaced {REPLACED_SCHEMA}"
    )
    fallback_expr = f"named_struct('text', row.text, 'replaced', CAST(array() AS {REPLACED_SCHEMA}))"
    return unnest_columns(
        nest_columns(docs, outcome=pseudonymise_udf(candidate_text)),
        expr(f"coalesce(outcome, {fallback_expr})"),
    )


def _replace_identifiers(
    text: str, formats: dict[str, IdentifierFormat], permutation: Permutation
) -> tuple[str, list]:
    next_matches = {
        kind: _find_next_identifier(text, 0, fmt, permutation)
        for kind, fmt in formats.items()
    }
    parts = []
    replaced = []
    cursor = 0
    offset_shift = 0
    while next_matches := {
        kind: match for kind, match in next_matches.items() if match
    }:
        first_kind = min(next_matches, key=lambda kind: next_matches[kind].start)
        start, end, pseudonym = next_matches[first_kind]
        parts += text[cursor:start], pseudonym
        replaced.append(
            (first_kind, start + offset_shift, start + offset_shift + len(pseudonym))
        )
        cursor = end
        offset_shift = offset_shift + len(pseudonym) - (end - start)
        for kind, match in next_matches.items():
            if match.start < cursor:
                next_matches[kind] = _find_next_identifier(
                    text, cursor, formats[kind], permutation
                )
    return "".join([*parts, text[cursor:]]), replaced


def _find_next_identifier(
    text: str, position: int, fmt: IdentifierFormat, permutation: Permutation
) -> _IdentifierMatch | None:
    """Return the first valid identifier at or after ``position``, or None.

    A greedy match may include trailing text, so an invalid one is retried without its last word.
    """
    pattern = re.compile(fmt.pattern)
    while match := pattern.search(text, position):
        value, position = match[0], match.start() + 1
        while pattern.fullmatch(value):
            if pseudonym := fmt.pseudonym(value, permutation):
                return _IdentifierMatch(
                    match.start(), match.start() + len(value), pseudonym
                )
            value = value.rpartition(" ")[0]
    return None
