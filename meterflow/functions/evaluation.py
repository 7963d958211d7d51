"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` so that selecting it evaluates it only once per row.

    The optimizer inlines a column's expression into every downstream filter that references it,
    so a document would be parsed once per predicate. A generator acts as an optimization barrier.
    """
    return explode(array(expression))
