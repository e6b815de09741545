"""Tests for the toxicity classifier. All toxic phrases and surrounding text are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakemarts.llm import queries, toxicity
from lakemarts.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

# Only the first three are toxic: a unigram, a bigram and a skip-gram. Some negatives reuse their words.
PHRASES = [
    "Nitwit!",
    "get lost",
    "shut {} up",
    "lost get",
    "up {} shut",
    "fine",
    "good",
    "well",
]


def example(seed):
    words = random_words(seed, 30, vocabulary=400)
    words.insert(seed % 30, PHRASES[seed % 8].format(f"filler{seed}"))
    return " ".join(words), int(seed % 8 < 3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(example, range(2400)), (None, 0), ("", 0), ("nitwit", None)]
    training_df = with_conflicting_columns(
        make_df(spark, "text string, toxic int", rows), "label"
    )
    return toxicity.train_toxicity_model(
        training_df, TrainingConfig(shard_bytes=200_000)
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    texts, labels = zip(*map(example, range(5000, 5400)))
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == labels) >= 0.98
    assert len(model.weights) < 500


def test_model_round_trips_through_table_and_prunes_to_max_weights(spark, model):
    weights_df = model.to_table(spark)
    assert (
        ToxicityModel.from_table(weights_df).weights.tolist() == model.weights.tolist()
    )
    top_magnitudes = sorted(abs(model.weights))[-3:]
    assert (
        sorted(abs(ToxicityModel.from_table(weights_df, max_weights=3).weights))
        == top_magnitudes
    )


def test_model_trained_on_empty_input_drops_no_documents(spark):
    empty_model = toxicity.train_toxicity_model(
        make_df(spark, "text string, toxic int", [])
    )
    documents_df = documents(spark, ["anything", None])
    assert collect_sorted_tuples(
        toxicity.with_toxicity_score(documents_df, empty_model), "score"
    ) == [(0.5,), (0.5,)]
    assert toxicity.drop_toxic(documents_df, empty_model).count() == 2
    assert (
        collect_sorted_tuples(
            toxicity.with_toxicity_score(documents(spark, []), empty_model)
        )
        == []
    )


def test_invalid_labels_are_ignored_and_conflicts_resolve_to_toxic(spark):
    label_rows = [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (3, 7), (None, 1), (9, 1)]
    labels_df = make_df(spark, "doc_id long, toxic int", label_rows)
    examples_df = toxicity.labelled_examples(documents(spark, "abcd"), labels_df)
    assert collect_sorted_tuples(examples_df, "text", "toxic") == [("a", 1), ("b", 0)]


def test_single_ftrl_step_matches_closed_form():
    config = TrainingConfig(
        alpha=0.5, beta=1.0, l1=0.2, l2=0.1, toxic_weight=1.0, epochs=1
    )
    weights = toxicity.ftrl_proximal(
        [np.array([0, 1])], np.array([1, 0.25, 1]), [True], config
    )
    expected_weight = (0.5 - 0.2) / ((1 + math.sqrt(0.25)) / 0.5 + 0.1)
    assert weights.tolist() == pytest.approx([expected_weight, 0, 0])


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_sets):
    data_dir = data_sets["sf0.1"]
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    recall, false_positive_rate = (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (1, 0)
    )
    assert recall >= 0.8 and false_positive_rate <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, data_sets, tmp_path):
    data_dir = data_sets["sf0.001"]
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_tuples(
        queries.toxicity_scores(spark, tmp_path)
    ) == collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
