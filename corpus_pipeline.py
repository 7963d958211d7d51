"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory. All
stages except the last return documents with the same columns as their input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from meterflow.llm.frames import nest_columns, materialize_with_cleanup
from meterflow.llm.jaccard_join import drop_near_duplicates
from meterflow.llm.language import identify_language, train_language_models
from meterflow.llm.pseudonyms import pseudonymise
from meterflow.llm.queries import packing_manifest, get_pseudonym_key, read_corpus
from meterflow.llm.suffix_dedup import remove_repeated_bytes

MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    If no document is labelled, no models can be trained and only those without letters are dropped.
    """
    language_models = train_language_models(docs)
    if not language_models:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_nest_original_columns(docs), language_models)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage of 50 bytes or more only in its first document. No rows are dropped."""
    deduped_df = remove_repeated_bytes(
        _nest_original_columns(docs), whole_characters=True
    )
    return _restore_with_text(
        deduped_df, when(col("text").isNotNull(), col("kept").cast("string"))
    )


def pseudonymise_identifiers(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal identifiers with format-preserving pseudonyms."""
    return _restore_with_text(
        pseudonymise(_nest_original_columns(docs), get_pseudonym_key(spark)),
        col("text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", pseudonymise_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Nest the original columns in a struct so they cannot collide with an operator's output."""
    return nest_columns(docs, doc_id=col("doc_id"), text=col("text"))


def _restore_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unnest the original columns, replacing ``text`` and updating ``n_chars`` if present."""
    docs = df.select(col("row").withField("text", text).alias("row")).select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
