"""Test passage deduplication against a brute-force search of all windows and line pairs."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakemarts.llm import queries
from lakemarts.llm.minhash import Banding
from lakemarts.llm.passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    shingles_of,
    similar_pairs,
    connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples

PASSAGE = " ".join(random_words(0, 50))


def words_to_remove(texts):
    """For each text, return the word positions in duplicate windows or near-duplicate lines."""
    removed_positions = [set() for _ in texts]
    first_doc_by_window = {}
    lines = []
    for doc_id, text in enumerate(texts):
        words, position = words_of(text), 0
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    b" ".join(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                removed_positions[doc_id].update(range(start, start + 50))
        for line in map(words_of, (text or "").split("\n")):
            if len(line) >= 50:
                lines.append(
                    (doc_id, range(position, position + len(line)), shingles_of(line))
                )
            position += len(line)
    component_ids = connected_components(
        len(lines), similar_pairs([line[2] for line in lines])
    )
    for (doc_id, span, _), first_line_index in zip(lines, component_ids):
        if lines[first_line_index][0] < doc_id:
            removed_positions[doc_id].update(span)
    return removed_positions


def assert_cleaned(texts, result_df):
    rows = collect_sorted_tuples(result_df, "doc_id", "text", "removed_words")
    for text, removed_positions, (_, cleaned, num_removed) in zip(
        texts, words_to_remove(texts), rows, strict=True
    ):
        expected_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        assert (words_of(cleaned), num_removed) == (
            expected_words,
            len(removed_positions),
        )
        assert removed_positions or cleaned == text


@pytest.mark.parametrize("options", [{}, {"block_bytes": 10_000, "sets_per_block": 3}])
def test_removed_words_match_brute_force(spark, options):
    rng = random.Random(0)
    shared_passages = [
        random_words(n, size) for n, size in enumerate((30, 49, 50, 51, 80, 200, 300))
    ]

    def make_text(seed):
        words = []
        for passage in rng.sample(shared_passages, 3):
            separator = rng.choice([" ", "\n"])
            filler_words = random_words(1000 * seed + len(words), rng.randrange(70))
            words += [
                *filler_words,
                separator,
                *replace_random_words(passage, seed, rng.randrange(2)),
                separator,
            ]
        return " ".join(words)

    long_text = " ".join(random_words(9, 40_000))
    texts = [
        *map(make_text, range(1, 50)),
        *EDGE_CASE_TEXTS,
        long_text,
        f"x {long_text[-2000:]}",
    ]
    assert_cleaned(texts, remove_repeated_passages(documents(spark, texts), **options))


def test_removal_preserves_surrounding_layout(spark):
    multiline_passage = PASSAGE.replace(" ", "\n", 30).upper()
    texts = [
        f"{PASSAGE} and again {PASSAGE}",
        f"Größe {PASSAGE} après",
        f"first\n{PASSAGE}\nlast\n",
        f"{PASSAGE}  tail",
        f"head {multiline_passage} end",
        f" {PASSAGE} ",
        PASSAGE.rsplit(" ", 1)[0],
    ]
    # At the default similarity, these lines would be removed entirely as near-duplicates of the passage.
    actual = sorted(
        remove_repeated_passages(documents(spark, texts), similarity=1).collect()
    )
    expected = [
        texts[0],
        "Größe après",
        "first\nlast\n",
        "tail",
        "head\nend",
        "",
        texts[6],
    ]
    assert [row.text for row in actual] == expected
    assert [row.removed_spans for row in actual[:2]] == [[], [(1, 51)]]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE),
        (2, PASSAGE),
        (2, "own"),
        (None, PASSAGE),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "version", "spans", "removed_words"
    )
    result_df = remove_repeated_passages(input_df)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        *rows[:2],
        (2, ""),
        (2, ""),
        *rows[4:],
    ]
    assert set(collect_sorted_tuples(result_df, "version", "spans")) == {
        ("my version", "my spans")
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_tuned_lsh_banding_has_high_recall_and_few_false_positives():
    banding = Banding.tuned(0.75, 0.99)
    assert banding.collision_probability(0.75) >= 0.99
    elements = np.random.default_rng(0).integers(0, 2**63, (4000, 140), np.uint64)

    def compute_collision_rate(shift):
        offsets = np.arange(len(elements) + 1) * 70
        a, b = (
            banding.keys(elements[:, start : start + 70].ravel(), offsets)
            for start in (0, shift)
        )
        return (a == b).any(axis=1).mean()

    assert compute_collision_rate(10) >= 0.985 and compute_collision_rate(56) < 0.01


def test_job_deduplicates_sample_dataset(spark, data_sets):
    table = pq.read_table(f"{data_sets['sf0.001']}/documents.parquet").sort_by("doc_id")
    result_df = queries.deduplicated_passages(spark, data_sets["sf0.001"])
    assert_cleaned(table["text"].to_pylist(), result_df)
