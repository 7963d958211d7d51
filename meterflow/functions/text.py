"""Column expressions for text cleaning and export formatting."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)
from pyspark.sql.types import NumericType, StructField

# The characters that have the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# XML entities for text content. The ampersand must come first to avoid double-escaping the others.
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def blank_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITESPACE))


def replace_whitespace(text: Column | str, replacement: str) -> Column:
    """Replace each run of whitespace with ``replacement``."""
    return regexp_replace(text, f"[{WHITESPACE}]+", replacement)


def extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Join text fields. Unlike in ``concat_ws``, nulls are treated as empty rather than skipped."""
    return concat_ws(separator, *map(blank_if_null, fields))


def format_zip(zip_code: Column | str) -> Column:
    """Format a ZIP code of exactly nine digits as ``12345-6789``; leave other values unchanged."""
    return regexp_replace(zip_code, r"\A([0-9]{5})([0-9]{4})\z", "$1-$2")


def split_zip(zip_code: Column, zip_4: Column) -> tuple[Column, Column]:
    """Split a ZIP code of nine or more characters into its five- and four-character parts.

    The characters need not be digits. For shorter codes, both inputs are returned unchanged.
    """
    has_plus_four = length(zip_code) >= 9
    return (
        when(has_plus_four, substring(zip_code, 1, 5)).otherwise(zip_code),
        when(has_plus_four, substring(zip_code, 6, 4)).otherwise(zip_4),
    )


def csv_line(fields: Iterable[StructField]) -> Column:
    """Build a CSV line with numbers unquoted, other values quoted and nulls written as ``""``.

    Spark's CSV writer can quote every field or only those that need it, but cannot quote by type.
    """
    quote, two_quotes = lit('"'), lit('""')

    def format_field(field: StructField) -> Column:
        text = col(field.name).cast("string")
        if not isinstance(field.dataType, NumericType):
            text = concat(quote, replace(text, quote, two_quotes), quote)
        return coalesce(text, two_quotes)

    return concat_ws(",", *map(format_field, fields))


def xml_text(text: Column | str) -> Column:
    """Escape text for an XML element. Null becomes an empty string."""
    escaped = blank_if_null(text)
    for character, entity in XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def escape_xml_attribute(text: Column | str) -> Column:
    """Escape text for a single-quoted XML attribute."""
    return replace(xml_text(text), lit("'"), lit("&apos;"))


def fill_template(template: str, **values: Column | str) -> Column:
    """Replace ``{name}`` placeholders with column values. Substitution is not recursive."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name])
    return concat(*parts)
