"""Tests for token counting and streaming encoding/decoding against the tokenizers library."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemarts.llm import bpe_stream, queries
from lakemarts.llm.bpe_stream import Decoder, Encoder
from lakemarts.llm.token_counts import count_merges, with_token_count
from lakemarts.llm.vocabulary import (
    FragmentCache,
    Vocabulary,
    read_tokenizer_definition,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    tokenizers,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

TEXT_FRAGMENTS = [*" \n\t.,!'<stA1é  ́\x1c", "<|endoftext|>", "'ll"]


@pytest.fixture(params=[0, 1], ids=["bytes", "word_ends"])
def path(request):
    return tokenizers()[request.param]


@cache
def vocabulary_at(path):
    return Vocabulary(read_tokenizer_definition(path))


def encode_text(path, text):
    return (
        vocabulary_at(path).tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def decode_ids(path, ids):
    return vocabulary_at(path).tokenizer.decode(ids, skip_special_tokens=False)


def test_token_counts_match_reference_tokenizer(spark, path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    input_df = with_conflicting_columns(documents(spark, rows), "n_tokens", "ids")
    counts_df = with_token_count(input_df, path)
    assert counts_df.columns == input_df.columns
    expected = [(doc_id, len(encode_text(path, text))) for doc_id, text in rows]
    assert sorted(
        collect_sorted_tuples(counts_df, "doc_id", "n_tokens"), key=str
    ) == sorted(expected, key=str)


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, path):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (0, None)]), "ids", "decoded"
    )
    decoded_df = bpe_stream.with_decoded_text(
        bpe_stream.with_token_ids(input_df, path), path
    )
    expected = [
        (doc_id, encode_text(path, text))
        for doc_id, text in [(0, None), *enumerate(EDGE_CASE_TEXTS)]
    ]
    expected = [(doc_id, ids, decode_ids(path, ids)) for doc_id, ids in expected]
    assert collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded") == expected
    assert (
        collect_sorted_tuples(
            bpe_stream.with_round_trip(input_df, path), "doc_id", "round_trip.*"
        )
        == expected
    )


def test_transforms_handle_empty_input_and_do_not_shuffle(spark, path):
    empty_df = make_df(spark, "text string", [])
    for transform in (
        with_token_count,
        bpe_stream.with_token_ids,
        bpe_stream.with_round_trip,
    ):
        assert collect_sorted_tuples(transform(empty_df, path)) == []
        assert "Exchange" not in get_physical_plan(
            transform(make_df(spark, "text string", [("a",)]), path)
        )


def test_decoding_skips_null_and_unknown_ids(spark, path):
    input_df = make_df(
        spark, "n int, ids array<int>", [(0, None), (1, [None, 70, -5, 999_999, 71])]
    )
    decoded_df = bpe_stream.with_decoded_text(input_df, path)
    assert collect_sorted_tuples(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, decode_ids(path, [70, 71])),
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_splitting_into_fragments_preserves_token_ids(texts):
    for path in tokenizers():
        fragments, offsets = vocabulary_at(path).fragments(pa.array(texts, pa.string()))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            parts = [part.decode() for part in fragments[start:stop].to_pylist()]
            assert [
                token_id for part in parts for token_id in encode_text(path, part)
            ] == encode_text(path, text)


def test_cache_eviction_does_not_change_results(monkeypatch, path):
    monkeypatch.setattr("lakemarts.llm.vocabulary.CACHE_BYTES", 100)
    fragment_cache = FragmentCache(
        vocabulary_at(path), lambda fragments: pa.array(fragments, pa.string())
    )
    for text in [
        " ".join(random_words(seed, seed % 20, vocabulary=30)) for seed in range(100)
    ]:
        assert "".join(fragment_cache.values(pa.array([text]))[0].to_pylist()) == text


def test_cache_handles_hash_collisions(monkeypatch, path):
    monkeypatch.setattr(
        "lakemarts.llm.vocabulary.hash_values", lambda x: np.zeros(len(x), "u8")
    )
    fragment_cache = FragmentCache(
        vocabulary_at(path), lambda fragments: pa.array(fragments, pa.string())
    )
    for text in ("a b", "c b a"):
        assert "".join(fragment_cache.values(pa.array([text]))[0].to_pylist()) == text


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "thein", "abcdefghijklmnopqrstuvwxyz", "-=.*"]
)
def test_encoder_streams_long_word_in_bounded_memory(path, alphabet):
    rng = random.Random(1)
    encoder = Encoder(vocabulary_at(path))
    ids = []
    word = "".join(rng.choices(alphabet, k=5000))
    for offset in range(0, len(word), 37):
        ids += encoder.feed(word[offset : offset + 37])
        assert len(encoder.pending) <= encoder.window < 1000
    assert ids and ids + encoder.end_word() == encode_text(path, word)


def test_lookahead_covers_cascading_merge_changes():
    # Pairs further right merge first, so one more letter shifts every pair before it.
    letters = "abcdefghijklmnopqrst"
    ranks = {
        pair: rank
        for rank, pair in enumerate(reversed(list(zip(letters, letters[1:]))))
    }
    tokens = [*letters, *map("".join, ranks)]
    stub_vocabulary = SimpleNamespace(
        ranks=ranks, ids={token: token for token in tokens}, word_end=""
    )
    encoder = Encoder(stub_vocabulary)
    assert encoder.lookahead == len(letters)
    word = "".join(letters[:size] for size in (20, 19, 20, 20, 19, 19, 7, 20))
    encoded = encoder.feed(word) + encoder.end_word()
    assert (encoded[0], encoded[10:12], "".join(encoded)) == ("ab", ["a", "bc"], word)
    assert len(encoded) == len(word) - count_merges(list(word), ranks)
    assert encoded.count("a") == 4


def test_decoder_buffers_incomplete_multibyte_characters():
    path = tokenizers()[0]
    decoder = Decoder(vocabulary_at(path))
    ids = np.array(encode_text(path, "𝄞"))
    assert [decoder.feed(ids[i : i + 1]) for i in range(len(ids))][-2:] == ["", "𝄞"]
    random_ids = np.random.default_rng(0).integers(0, 300, 5000)
    decoded_chunks = [decoder.feed(chunk) for chunk in np.array_split(random_ids, 777)]
    assert "".join(decoded_chunks) + decoder.end_text() == decode_ids(
        path, random_ids.tolist()
    )


def test_readable_decoding_replaces_end_of_word_markers_with_spaces():
    path = tokenizers()[1]
    ids = np.array(encode_text(path, "Café  NAÏVE"))
    assert Decoder(vocabulary_at(path), readable=True).feed(ids) == "café naïve "


@pytest.mark.parametrize(
    ("part", "change"),
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"use_regex": False})],
)
def test_rejects_unsupported_tokenizer_config(part, change):
    spec = json.loads(Path(tokenizers()[0]).read_text(encoding="utf-8"))
    with pytest.raises(ValueError):
        Vocabulary(json.dumps(spec | {part: spec[part] | change}))


def test_queries_match_reference_tokenizers_on_sample_data(spark, data_sets):
    data_dir = data_sets["sf0.001"]
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    byte_tokenizer, word_end_tokenizer = map(Tokenizer.from_file, tokenizers())

    def make_expected_count_row(row):
        count = len(byte_tokenizer.encode(row["text"]))
        return row["doc_id"], len(row["text"].encode()), count, count > 512

    def make_expected_round_trip_row(row):
        ids = word_end_tokenizer.encode(row["text"]).ids
        texts = " ".join(map(str, ids)), word_end_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == list(
        map(make_expected_count_row, rows)
    )
    assert collect_sorted_tuples(queries.token_round_trips(spark, data_dir)) == list(
        map(make_expected_round_trip_row, rows)
    )
