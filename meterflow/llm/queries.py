"""Queries that run the corpus operators on a folder of tables with production settings.

Where an operator returns full texts or token lists, its query reports their digests, which are
sufficient to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from meterflow.execution import ensure_parallelism
from meterflow.llm.jaccard_join import similarity_classes
from meterflow.llm.language import identify_language, train_language_models
from meterflow.llm.packing import tokenize_and_split, pack_pieces
from meterflow.llm.pseudonyms import pseudonymise
from meterflow.llm.search import quantize, top_k
from meterflow.llm.style_tree import extract_main_text
from meterflow.llm.substring_dedup import remove_repeated_words
from meterflow.llm.suffix_dedup import remove_repeated_bytes
from meterflow.llm.tokens import load_vocabulary, round_trip

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PSEUDONYM_KEY_CONF = "spark.meterflow.pseudonym.secret"
# Placeholder key for demos only. Anyone can reverse pseudonyms generated with it.
DEMO_KEY = "trial-only"


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{folder}/{table}.parquet"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, falling back to ``DEMO_KEY``.

    The config entry is named so that Spark redacts its value in logs.
    """
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY).encode()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics after removing all repeated spans of 35 or more words."""
    return remove_repeated_words(read_corpus(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    clusters = similarity_classes(read_corpus(spark, folder).select("doc_id", "text"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics after deduplicating 50-byte substrings.

    Each substring is kept only in the first document that contains it.
    """
    return remove_repeated_bytes(read_corpus(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, reporting token counts and digests."""
    tokens = round_trip("text", load_vocabulary("byte_bpe_50k.json"))
    encoded = read_corpus(spark, folder).select("doc_id", tokens.alias("tokens"))
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(array_join(CAST(tokens.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in a training sequence and a checksum of its token ids."""
    vocabulary = load_vocabulary("word_bpe_49k.json")
    pieces = tokenize_and_split(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest for packing the corpus into sequences of 2,048 tokens."""
    return packing_manifest(read_corpus(spark, folder))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_corpus(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of identifiers replaced."""
    return pseudonymise(
        read_corpus(spark, folder), get_pseudonym_key(spark)
    ).selectExpr("doc_id", "text", "bigint(size(replaced)) AS n_replaced")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus(spark, folder).withColumn("held_out", held_out)
    predictions = identify_language(
        docs, train_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")
