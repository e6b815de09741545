"""Test the corpus pipeline on synthetic documents with injected duplicates and synthetic toxic text."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    random_words,
    tokenizers,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(random_words(999, 60))


def write_inputs(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "score", "row", "removed_words"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: " ".join(random_words(n, 80)) for n in range(60)} | {60: None, 61: ""}
    clean[62] = f"{' '.join(random_words(62, 80))} {PASSAGE}"
    toxic = {n: " ".join([*random_words(n, 80), "nitwit"]) for n in range(100, 120)}
    duplicates = {
        200: clean[1],
        201: " ".join(replace_random_words(random_words(2, 80), 0, 1)),
    }
    unique_text = " ".join(random_words(300, 80))
    texts = [
        *(clean | toxic | duplicates | {300: f"{PASSAGE} {unique_text}"}).items(),
        (3, clean[3]),
    ]
    labels = [(n, 0) for n in range(40)] + [(n, 1) for n in range(100, 115)]
    write_inputs(spark, tmp_path, texts, labels)

    token_ids_by_doc = {}
    for doc_id, _, packed in collect_sorted_tuples(
        corpus_pipeline.run(spark, tmp_path), "doc_id", "start", "ids"
    ):
        token_ids_by_doc[doc_id] = (
            token_ids_by_doc.get(doc_id, []) + np.frombuffer(packed, "<u4").tolist()
        )
    decode = Tokenizer.from_file(tokenizers()[0]).decode
    assert {
        n: decode(token_ids[:-1]) for n, token_ids in token_ids_by_doc.items()
    } == clean | {60: "", 300: unique_text}


def test_filtering_stages_preserve_schema_and_update_n_chars(spark, tmp_path):
    texts = [
        (1, f"{PASSAGE} {' '.join(random_words(1, 80))}"),
        (2, PASSAGE),
        (None, None),
    ]
    unique_text = " ".join(random_words(3, 80))
    docs_df = input_df = write_inputs(
        spark, tmp_path, [*texts, (3, f"{unique_text} {PASSAGE}")], []
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, tmp_path)
        assert docs_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(docs_df, "doc_id", "n_chars") == [
        (1, len(texts[0][1])),
        (3, len(unique_text)),
        (None, None),
    ]
    assert set(collect_sorted_tuples(docs_df, "row", "removed_words")) == {
        ("my row", "my removed_words")
    }


def test_passage_removal_udf_is_evaluated_once_despite_filter(spark, tmp_path):
    docs_df = write_inputs(spark, tmp_path, [(1, PASSAGE), (2, PASSAGE)], [])
    result_df = corpus_pipeline.without_repeated_passages(spark, docs_df, tmp_path)
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no_rows", "no_text"])
def test_handles_corpus_without_text(spark, tmp_path, texts):
    write_inputs(spark, tmp_path, texts, [])
    assert collect_sorted_tuples(corpus_pipeline.run(spark, tmp_path), "length") == [
        (1,)
    ] * len(texts)
