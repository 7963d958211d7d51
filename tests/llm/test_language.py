"""Tests for language identification: phrase counts against brute force, and held-out accuracy."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from meterflow.llm.language import (
    SuffixAutomaton,
    identify_language,
    train_language_models,
)
from meterflow.llm.queries import document_languages
from tests.comparison import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    ("en", "the weather of the north is cold and the meters are read in the morning"),
    ("de", "das Wetter im Norden ist kalt und die Zähler werden am Morgen abgelesen"),
    (None, "ничей текст"),
    ("xx", None),
    ("yy", "1234"),
]


def count_phrases_brute_force(text, sample):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_counts_match_greedy_longest_match_parse(sample, text):
    data = np.frombuffer(text.encode(), np.uint8)
    automaton = SuffixAutomaton(sample.encode())
    phrase_counts = automaton.count_phrases(data, np.array([0]), np.array([len(data)]))
    assert phrase_counts.tolist() == [count_phrases_brute_force(text, sample)]


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    ground_truth = spark.read.parquet(f"{sample_folder}/documents.parquet")
    predictions = (
        document_languages(spark, sample_folder)
        .join(ground_truth, "doc_id")
        .filter("held_out")
    )
    accuracy, min_score, max_score = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "min(score)", "max(score)"
    ).first()
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1


def test_handles_edge_case_texts_and_scores_end_of_long_text(table, documents):
    models = train_language_models(table(LABELLED_SCHEMA, *TRAINING_SAMPLES))
    long_text = "the cold north " * 2_000 + "die Zähler werden abgelesen " * 9_000
    texts = [None, "", "12 + 3 €", "THE COLD MORNING!", long_text, "совсем другой язык"]
    rows = collect_sorted_rows(
        identify_language(documents(enumerate(texts)), models).drop("text")
    )
    assert list(models) == ["de", "en"]
    assert [row[1] for row in rows[:5]] == ["und", "und", "und", "en", "de"]
    assert [score > 0.1 for _, _, score in rows] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]


def test_language_is_undetermined_without_training_data(table, documents):
    predictions = identify_language(
        documents([(1, "words")]), train_language_models(table(LABELLED_SCHEMA))
    )
    assert collect_sorted_rows(predictions) == [(1, "words", "und", 0.0)]
