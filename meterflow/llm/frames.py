"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from meterflow.execution import create_scratch_folder, scratch_scope
from meterflow.operators.joins import lookup_join

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its shuffle files."""
    return _materialize_to(create_scratch_folder(df.sparkSession, "corpus"), df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    folder = create_scratch_folder(spark, "corpus")
    with scratch_scope():
        return _materialize_to(folder, build_df())


def _materialize_to(folder: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(f"{folder}/rows", compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unnest_columns(df: DataFrame, result: Column) -> DataFrame:
    """Undo :func:`nest_columns` and add the fields of ``result``, replacing same-named columns."""
    nested_df = df.select("row", result.alias("result"))
    new_cols = {name.lower() for name in nested_df.schema["result"].dataType.names}
    passthrough = [
        c for c in nested_df.schema["row"].dataType.names if c.lower() not in new_cols
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in passthrough), "result.*"
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as columns, replacing same-named columns."""
    return unnest_columns(nest_columns(df, result=result), col("result"))


def digest(content: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, for use as a join key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def join_results_by_digest(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Nest the document columns in ``row`` and join to ``results_df`` on the text digest."""
    return lookup_join(
        nest_columns(docs, digest=digest(text_or_empty())), results_df, ["digest"]
    )
