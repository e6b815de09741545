"""Test that retrieval packing uses each token once, fills sequences and groups related documents."""

import math
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakemarts.llm import bm25, queries
from lakemarts.llm.packing import pack_by_retrieval, build_padded_sequences
from lakemarts.llm.runtime import prepare_workers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    tokenizers,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EOS_TOKEN_ID = 1


def pack(df, **options):
    segments = pack_by_retrieval(df, tokenizers()[0], EOS_TOKEN_ID, **options).collect()
    return sorted(segments, key=lambda segment: (segment.sequence_id, segment.offset))


def group_by_sequence(segments):
    return [
        list(group)
        for _, group in groupby(segments, lambda segment: segment.sequence_id)
    ]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizers()[0])
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def test_packs_each_token_once_and_fills_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, 7 * n, 300)) for n in range(40)),
        *["same"] * 20,
    ]
    input_df = with_conflicting_columns(
        documents(spark, texts), "topic", "start", "ids"
    )
    segments = pack(input_df, sequence_tokens=64, shard_bytes=8000)
    for doc_id, text in enumerate(texts):
        doc_segments = sorted(
            (s for s in segments if s.doc_id == doc_id),
            key=lambda segment: segment.start,
        )
        token_ids = ids_of(text)
        assert (
            np.frombuffer(
                b"".join(segment.ids for segment in doc_segments), "<u4"
            ).tolist()
            == token_ids
        )
        assert [s.start for s in doc_segments] == np.cumsum(
            [0, *(s.length for s in doc_segments[:-1])]
        ).tolist()
        assert {segment.doc_tokens for segment in doc_segments} == {len(token_ids)}
    sequence_lengths = []
    for sequence in group_by_sequence(segments):
        *offsets, total = np.cumsum(
            [0, *(segment.length for segment in sequence)]
        ).tolist()
        assert [segment.offset for segment in sequence] == offsets
        sequence_lengths.append(total)
    task_ids = {segment.sequence_id >> 32 for segment in segments}
    assert max(sequence_lengths) == 64 and sum(
        total < 64 for total in sequence_lengths
    ) <= len(task_ids)


def test_neighbours_share_seed_document_topic(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{n}" for n in range(40)] for topic in range(8)]
    texts = [
        " ".join(["the", "and", *rng.sample(topics[n % 8], 10)]) for n in range(160)
    ]
    segments = pack(documents(spark, texts), sequence_tokens=200)
    remaining_ids = set(range(160))
    for seed, *neighbours in group_by_sequence(segments):
        scores = [segment.score for segment in neighbours]
        assert seed.score is None and scores == sorted(scores, reverse=True)
        for segment in (seed, *neighbours):
            same_topic_ids = {
                doc_id for doc_id in remaining_ids if doc_id % 8 == seed.doc_id % 8
            }
            assert (
                segment is seed
                or not same_topic_ids
                or segment.doc_id in same_topic_ids
            )
            remaining_ids.discard(segment.doc_id)


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    corpus = [random_words(n, 5 + n, 30) for n in range(20)]
    texts = [" ".join(words) for words in corpus]
    prepare_workers(spark)
    statistics = bm25.compute_corpus_statistics(documents(spark, texts).select("text"))
    doc_freqs = Counter(word for words in corpus for word in set(words))
    mean_length = sum(map(len, corpus)) / len(corpus)

    def compute_bm25(query, words):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(words) / mean_length)
        return sum(
            math.log(
                1 + (len(corpus) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            * (term_freq * (bm25.K1 + 1) / (term_freq + length_norm))
            for word, term_freq in Counter(words).items()
            if word in query
        )

    scores = bm25.ShardIndex(pa.array(texts[:8]), statistics).scores(7)
    assert scores[:7] == pytest.approx(
        [compute_bm25(corpus[7], words) for words in corpus[:7]]
    )


def test_result_is_independent_of_input_order(spark):
    rows = [(n % 30, " ".join(random_words(n % 40, 20, 50))) for n in range(130)] + [
        (None, "a")
    ] * 2
    forward_result, reversed_result = (
        pack(
            documents(spark, input_rows, num_partitions),
            sequence_tokens=100,
            shard_bytes=2000,
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert forward_result == reversed_result
    assert Counter(s.doc_id for s in forward_result if s.start == 0) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_distributes_large_duplicate_group_across_tasks(spark):
    segments = pack(documents(spark, ["all the same text"] * 3000), shard_bytes=5000)
    assert (
        max(Counter(segment.sequence_id >> 32 for segment in segments).values()) < 1500
    )


def test_concatenates_segments_into_padded_sequences(spark, ids_of):
    input_df = documents(spark, ["one two three"] * 2)
    segments_df = pack_by_retrieval(
        input_df, tokenizers()[0], EOS_TOKEN_ID, sequence_tokens=6
    )
    full, padded = sorted(
        build_padded_sequences(segments_df, 999, sequence_tokens=6).collect()
    )
    token_ids = np.frombuffer(full.ids + padded.ids, "<u4").tolist()
    assert token_ids == ids_of("one two three") * 2 + [999] * 4
    assert (full[2:], padded[2:]) == ((6, [0, 4], [0, 1]), (2, [0], [1]))


def test_empty_input_returns_no_segments(spark):
    assert pack(documents(spark, [])) == []


def test_job_packs_sample_dataset(spark, data_sets, ids_of):
    rows = pq.read_table(f"{data_sets['sf0.001']}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in rows
    }
    segments = collect_sorted_tuples(
        queries.packed_sequences(spark, data_sets["sf0.001"])
    )
    for doc_id, start, length, checksum, *_ in segments:
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(segment[2] for segment in segments) == total_tokens
    assert len({segment[5] for segment in segments}) == math.ceil(total_tokens / 2048)
