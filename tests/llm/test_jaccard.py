"""Test the n-gram Jaccard similarity join and its helpers against brute-force results."""

import random

import numpy as np
import pytest

from lakemarts.llm import queries
from lakemarts.llm.components import find_connected_components
from lakemarts.llm.jaccard import (
    drop_near_duplicates,
    build_text_classes,
    with_jaccard_components,
)
from lakemarts.llm.overlaps import Incidence, overlap_counts
from lakemarts.llm.runtime import prepare_workers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    degrees,
    documents,
    replace_random_words,
    random_words,
    shingles_of,
    similar_pairs,
    connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_table, make_df, run_sql, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def corpus():
    """Build texts with near-duplicates around the threshold, a long chain and shared boilerplate."""
    base = random_words(0, 120)
    long_text = random_words(1, 600)
    footer = random_words(2, 60)
    word_lists = [replace_random_words(base, n, n % 6) for n in range(40)]
    word_lists += [long_text[start : start + 100] for start in range(0, 500, 10)]
    word_lists += [random_words(100 + n, n) + footer for n in range(25)]
    word_lists += [random_words(200 + n, 40, vocabulary=2) for n in range(30)]
    word_lists += [random_words(3, 104)[:size] for size in (104, 79, 59)]
    word_lists += [
        random_words(4, 30_000),
        replace_random_words(random_words(4, 30_000), 0, 200),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "a b",
        "É",
        "é",
        None,
        "",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "length", "options"),
    [(75, 5, {}), (75, 5, {"block_bytes": 20_000, "sets_per_block": 4}), (40, 2, {})],
    ids=["default", "small_blocks", "loose_bigrams"],
)
def test_links_and_components_match_brute_force(spark, percent, length, options):
    texts = corpus()
    shingle_sets = [shingles_of(words_of(text), length) for text in texts]
    pairs = similar_pairs(shingle_sets, percent)
    num_docs = len(texts)
    component_ids = connected_components(num_docs, pairs)
    expected = zip(
        range(num_docs), map(len, shingle_sets), component_ids, degrees(num_docs, pairs)
    )
    result_df = with_jaccard_components(
        documents(spark, texts),
        similarity=percent / 100,
        shingle_words=length,
        **options,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == list(expected)


def test_connects_large_near_duplicate_group_without_comparing_all_pairs(spark):
    texts = [
        *corpus(),
        *(
            " ".join(replace_random_words(random_words(5, 200), n, 1))
            for n in range(400)
        ),
    ]
    pairs = similar_pairs([shingles_of(words_of(text)) for text in texts])
    classes = build_text_classes(
        documents(spark, texts), count_links=False, sets_per_block=8
    ).collect()
    component_ids = connected_components(len(texts), pairs)
    assert all(row.component_id == component_ids[row.first_id] for row in classes)
    assert sum(row.n_links for row in classes) < len(pairs) / 4


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "other"),
        (7, "A b"),
        (None, "a b"),
        (None, None),
        (8, ""),
    ]
    conflicting_columns = ("digest", "size", "node", "component_id", "row")
    input_df = with_conflicting_columns(documents(spark, rows), *conflicting_columns)
    result_df = with_jaccard_components(input_df)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (5, 1, 5, 0),
        (5, 1, 5, 3),
        (5, 1, 5, 3),
        (7, 1, 5, 3),
        (8, 0, 8, 0),
        (None, 0, None, 0),
        (None, 1, 5, 3),
    ]
    assert set(collect_sorted_tuples(result_df, "digest", "size")) == {
        ("my digest", "my size")
    }
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (5, "a b"),
        (5, "other"),
        (8, ""),
        (None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(with_jaccard_components(documents(spark, []))) == []


def test_overlap_counts_handles_sparse_and_dense_columns():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(5000), 60), *rng.sample(range(20), 15)} for _ in range(150)
    ]
    packed = [np.array(sorted(elements), np.uint64).tobytes() for elements in sets]
    actual = overlap_counts(Incidence.of(packed[:80]), Incidence.of(packed[80:]))
    assert actual.tolist() == [[len(a & b) for b in sets[80:]] for a in sets[:80]]


def test_contracts_graph_too_large_for_one_task(spark):
    prepare_workers(spark)
    edges = (
        [(n, n + 1) for n in range(99)]
        + [(150, n) for n in range(100, 150)]
        + [(151, 152)]
    )
    roots = dict(
        find_connected_components(make_df(spark, "a long, b long", edges), 20).collect()
    )
    expected = connected_components(153, edges)
    assert (
        len({(roots[node], component_id) for node, component_id in enumerate(expected)})
        == 3
    )
    assert len(set(roots.values())) == 3


def test_job_matches_reference_sql(spark, data_sets):
    expected = run_sql(
        queries.sql_definition("jaccard_components"), data_sets["sf0.01"]
    )
    assert_same_table(queries.jaccard_components(spark, data_sets["sf0.01"]), expected)
