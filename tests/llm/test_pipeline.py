"""Tests for the pipeline stages and how operators handle empty tables and column name clashes."""

import random
import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from meterflow.llm.fingerprints import fingerprint
from meterflow.llm.jaccard_join import similarity_classes
from meterflow.llm.style_tree import extract_main_text
from meterflow.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import generate_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_COLUMNS = (
    """row result digest size class spans kept score replaced outcome length key0
    layout""".split()
)


def with_clashing_columns(docs):
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def test_each_stage_applies_its_transform_and_preserves_other_columns(spark, table):
    rng = random.Random(0)
    first, second, third, passage = (
        " ".join(generate_words(rng, n)) for n in (200, 150, 120, 60)
    )
    texts = {
        1: f"{first} {passage}",
        2: f"{first} {passage} edited",
        3: f"{second}|{passage}",
        4: f"{third} 192.0.2.17",  # Synthetic IP address.
        5: "12345 ...",
        6: None,
        None: " ".join(generate_words(rng, 30)),
    }
    rows = [(i, text, "xx", None, text and len(text)) for i, text in texts.items()]
    docs = with_clashing_columns(
        table(DOCUMENT_SCHEMA, *rows, rows[0], (7, "чужой язык", None, "s", 10))
    )
    expected_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "unused").toArrow())
        assert docs.dtypes == expected_dtypes
        output_rows = docs.collect()
        assert all(
            row[5:] == tuple(CLASHING_COLUMNS) and row.n_chars == len(row.text)
            for row in output_rows
        )
        stage_outputs.append({row.doc_id: row.text for row in output_rows})

    assert stage_outputs[0].keys() == {1, 2, 3, 4, None}
    assert (
        stage_outputs[1] == {i: texts[i] for i in (1, 3, 4, None)} and docs.count() == 4
    )
    assert stage_outputs[2] == stage_outputs[1] | {3: f"{second}|"}
    assert (
        re.fullmatch(rf"{third} \d{{3}}\.\d\.\d\.\d\d", stage_outputs[3][4])
        and stage_outputs[3][4] != texts[4]
    )
    assert stage_outputs[3] | {4: texts[4]} == stage_outputs[2]
    pieces = corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
    assert {piece.doc_id for piece in pieces} == {1, 3, 4, None}


def test_pipeline_handles_empty_table(spark, table, tmp_path):
    table(DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and packed.columns[-2:] == ["sequence_id", "offset"]


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_words, similarity_classes, fingerprint, extract_main_text],
)
@pytest.mark.parametrize("rows", [[], [(1, "a b", None, "<p>a b")]])
def test_other_operators_handle_empty_tables_and_clashing_columns(
    table, operator, rows
):
    docs = table("doc_id long, text string, url string, html string", *rows)
    result = operator(with_clashing_columns(docs))
    assert len(result.collect()) == len(rows) and len(set(result.columns)) == len(
        result.columns
    )
