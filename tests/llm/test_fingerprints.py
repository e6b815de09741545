"""Test content-defined chunking and fingerprint containment."""

import numpy as np
import pytest

from lakemarts.llm.arrays import mix64
from lakemarts.llm.fingerprints import (
    ChunkingConfig,
    decode_fingerprint,
    with_containment,
    with_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples, values

TEXT = " ".join(random_words(0, 2000))
OTHER = " ".join(random_words(1, 2000))


def compute_containments(spark, *pairs):
    df = make_df(spark, "a string, b string", pairs).coalesce(1)
    df = with_fingerprint(with_fingerprint(df, "a", "a"), "b", "b")
    return values(with_containment(df, "a", "b"), "containment")


def test_chunk_boundaries_match_bytewise_gear_hash():
    gear_table = mix64(np.arange(1, 257, dtype=np.uint64)).tolist()
    data = (TEXT + "z" * 900).encode()
    cut_points, rolling_hash = [0], 0
    for position, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + gear_table[byte]) & 0xFFFF
        size = position - cut_points[-1]
        if size >= 16 and rolling_hash < (512 if size <= 64 else 2048) or size == 256:
            cut_points.append(position)
    # Other texts in the same batch must not affect the boundaries.
    batch = np.frombuffer(b"before" + data + b"after", np.uint8)
    offsets = np.array([0, 6, 6 + len(data), len(batch)])
    _, actual, _ = ChunkingConfig().boundaries(batch, offsets)
    assert [cut_point - 6 for cut_point in actual] == sorted({*cut_points, len(data)})


def test_containment_reflects_overlap_regardless_of_position(spark):
    quarter = len(TEXT) // 4
    identical, shifted, substring, superstring, edited, unrelated = (
        compute_containments(
            spark,
            (TEXT, TEXT),
            (TEXT, f"é {TEXT}"),
            (TEXT[quarter : 2 * quarter], TEXT),
            (TEXT, TEXT[quarter : 2 * quarter]),
            (TEXT, TEXT[:-quarter] + OTHER[:quarter]),
            (TEXT, OTHER),
        )
    )
    assert (identical, unrelated) == (1, 0) and shifted > 0.97 and substring > 0.9
    assert (superstring, edited) == pytest.approx((0.25, 0.75), abs=0.03)


def test_empty_texts_only_match_empty_texts(spark):
    assert compute_containments(
        spark, (None, ""), ("", "a"), ("a", None), ("a", "a")
    ) == [1, 0, 0, 1]


def test_fingerprints_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(2, 100_000))]
    input_df = with_conflicting_columns(documents(spark, texts * 2), "fingerprint")
    fingerprints = [
        value
        for _, value in collect_sorted_tuples(
            with_fingerprint(input_df), "doc_id", "fingerprint"
        )
    ]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :] and fingerprints[
        :2
    ] == ["", ""]
    assert len(set(fingerprints)) == len(texts) - 1
    assert (decode_fingerprint(fingerprints[-1]) & 0xFFFF).sum() == len(texts[-1])
    assert collect_sorted_tuples(with_fingerprint(documents(spark, []))) == []


def test_rejects_out_of_order_chunk_sizes():
    with pytest.raises(ValueError):
        ChunkingConfig(smallest=128, normal=64)
