"""Test corpus queries on the sample tables against SQL, plain Python or the tokenizers library."""

import hashlib
import html
import os
import re

import duckdb
import pytest
from tokenizers import Tokenizer

from meterflow.llm import queries, sql
from tests.llm.corpora import (
    find_duplicate_clusters,
    normalize_rows,
    shingle_set,
    without_repeated_bytes,
)

# PII formats in the sample documents: emails, phone numbers, IP addresses and card numbers.
PII_PATTERN = (
    r"\w+\.\d+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b|\b\d{16}\b"
)


def run_sql(folder, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection.sql(statement).fetchall()


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_folder):
    return run_sql(sample_folder, "SELECT doc_id, text FROM documents")


@pytest.fixture
def assert_gives(spark, sample_folder):
    def assert_query_result(query, expected):
        assert normalize_rows(query(spark, sample_folder).collect()) == normalize_rows(
            expected
        )

    return assert_query_result


def test_nearest_vectors(assert_gives, sample_folder):
    assert_gives(
        queries.nearest_vectors, run_sql(sample_folder, sql.NEAREST_VECTORS_SQL)
    )


def test_repeated_words(assert_gives, sample_folder):
    assert_gives(queries.repeated_words, run_sql(sample_folder, sql.REPEATED_WORDS_SQL))


def test_repeated_bytes(assert_gives, texts):
    deduplicated = without_repeated_bytes(texts, 50)
    assert_gives(
        queries.repeated_bytes,
        [(*row, len(s), sha256(retained)) for *row, s, retained in deduplicated],
    )


def test_near_duplicate_classes(assert_gives, texts):
    expected = [
        (doc_id, len(shingle_set(text, 5)), min(texts[index][0] for index in cluster))
        for (doc_id, text), cluster in zip(
            texts, find_duplicate_clusters(texts, 5, 0.75)
        )
    ]
    assert_gives(queries.near_duplicate_classes, expected)


def test_token_round_trip(assert_gives, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(part.encode()) for part in hash_inputs))
        )
    assert_gives(queries.token_round_trip, expected)


def test_page_main_text(assert_gives, sample_folder):
    expected = []
    for page_id, url, page in run_sql(
        sample_folder, "SELECT page_id, url, html FROM pages"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_gives(queries.page_main_text, expected)


def test_replaces_all_pii_and_leaves_clean_documents_unchanged(
    spark, sample_folder, texts
):
    rows = queries.pseudonymised_documents(spark, sample_folder).collect()
    rows_by_doc_id = {row.doc_id: row for row in rows}
    for doc_id, text in texts:
        pii_values = re.findall(PII_PATTERN, text)
        assert not any(value in rows_by_doc_id[doc_id].text for value in pii_values)
        if not pii_values and "=" not in text:
            assert rows_by_doc_id[doc_id][1:] == (text, 0)
    assert sum(row.n_replaced for row in rows_by_doc_id.values()) > 20
