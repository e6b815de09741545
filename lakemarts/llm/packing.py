"""Pack documents into training sequences so that lexically related ones share a context window."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.arrays import (
    concat_arrays,
    lengths_to_offsets,
    rebatch_by_size,
    to_binary,
)
from lakemarts.llm.bm25 import Postings, ShardIndex, compute_corpus_statistics
from lakemarts.llm.runtime import kept_by_worker, prepare_workers, shuffle_partitions
from lakemarts.llm.vocabulary import (
    FragmentCache,
    Vocabulary,
    read_tokenizer_definition,
)

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 4 << 20
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " score double, ids binary"
)

_SHARDS_PER_TASK = 64
_DOCUMENTS_PER_TOPIC_SLICE = 256
_FRAGMENTS_PER_CALL = 512


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents, each ending in ``eos_token_id``, into sequences; return one row per piece.

    Documents are partitioned by their highest-weighted term into shards of ``shard_bytes``, each
    with its own BM25 index. A sequence starts with a seed document and is filled with the seed's
    top-scoring unused neighbours. A document that overflows is split and its remainder seeds the
    next sequence, so only the last sequence of a task can be incomplete.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    encoded as little-endian 32-bit ``ids``. It is placed at ``offset`` in ``sequence_id``.
    ``score`` is its BM25 score against the seed, or null for a seed. Sequence ids are unique but
    not consecutive.

    Null or empty text yields only ``eos_token_id``; long text spans multiple sequences. Duplicate
    rows are packed separately, null ids are preserved, score ties are broken by topic and id, and
    other columns are dropped. Empty input yields no pieces. Task retries are deterministic.
    """
    if sequence_tokens < 1 or not 0 < shard_bytes <= 1 << 29:
        raise ValueError(
            "a sequence needs a token, and a shard between 1 byte and 512 MB"
        )
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = read_tokenizer_definition(tokenizer_path)
    texts_df = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    corpus_stats = compute_corpus_statistics(texts_df.select("text"))
    broadcast_stats = spark.sparkContext.broadcast(corpus_stats)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _SequencePacker(TaskContext.get().partitionId() << 32, sequence_tokens)
        for shard in rebatch_by_size(batches, "text", shard_bytes):
            token_ids, offsets = _cached_tokenizer(definition).ids(shard["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            index = ShardIndex(shard["text"], broadcast_stats.value)
            yield _pieces_to_record_batch(
                shard["doc_id"],
                token_ids,
                offsets,
                packer.fill(index, np.diff(offsets)),
            )

    num_shards = corpus_stats.text_bytes // shard_bytes
    num_tasks = max(
        1, min(num_shards, shuffle_partitions(spark)), num_shards // _SHARDS_PER_TASK
    )
    return _partition_by_topic(texts_df, broadcast_stats, num_tasks).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces_df: DataFrame, pad_token_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate pieces into one row per sequence with padded ``ids`` and document offsets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        token_ids, 4 * sequence_tokens, F.lit(pad_token_id.to_bytes(4, "little"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _partition_by_topic(
    df: DataFrame, broadcast_stats: Broadcast, tasks: int
) -> DataFrame:
    """Partition documents by their highest-weighted term and sort them deterministically.

    A term's document frequency bounds the size of its topic, so it sets the number of salt buckets.
    """

    @F.arrow_udf("struct<term: long, slices: long>")
    def assign_topic(texts: pa.Array) -> pa.Array:
        postings = Postings(texts)
        doc_freqs = broadcast_stats.value.document_frequencies(postings.terms)
        weights = broadcast_stats.value.weights(postings) * (doc_freqs > 1)
        max_weights = np.zeros(len(texts))
        top_terms = np.zeros(len(texts), np.uint64)
        np.maximum.at(max_weights, postings.documents, weights)
        top_postings = np.flatnonzero(weights == max_weights[postings.documents])
        np.maximum.at(
            top_terms, postings.documents[top_postings], postings.terms[top_postings]
        )
        salt_buckets = (
            1
            + broadcast_stats.value.document_frequencies(top_terms)
            // _DOCUMENTS_PER_TOPIC_SLICE
        )
        salt_buckets[postings.lengths == 0] = 1 + broadcast_stats.value.documents
        return pa.StructArray.from_arrays(
            [top_terms.view(np.int64), salt_buckets], ["term", "slices"]
        )

    return (
        df.withColumn("topic", assign_topic("text"))
        .repartition(tasks, "topic.term", F.pmod(F.xxhash64("doc_id"), "topic.slices"))
        .sortWithinPartitions("topic.term", "doc_id", "text")
        .drop("topic")
    )


class _SequencePacker:
    """Greedily packs documents into sequences, carrying a partial one over to the next shard."""

    def __init__(self, first_sequence_id: int, capacity: int) -> None:
        self._sequence = first_sequence_id
        self._offset = 0
        self._capacity = capacity

    def fill(self, index: ShardIndex, doc_lengths: np.ndarray) -> Iterator[tuple]:
        """Pack each document once, yielding (doc_index, start, length, sequence, offset, score)."""
        is_packed = np.zeros(len(doc_lengths), bool)
        doc_index, score, scores = 0, None, None
        for _ in doc_lengths:
            is_packed[doc_index] = True
            yield from self._place(doc_index, int(doc_lengths[doc_index]), score)
            is_seed = 0 < self._offset <= doc_lengths[doc_index]
            if is_seed or scores is None:
                scores = index.scores(doc_index)
                scores[is_packed] = -1
            doc_index = int(scores.argmax())
            score, scores[doc_index] = float(scores[doc_index]), -1

    def _place(
        self, doc_index: int, doc_length: int, score: float | None
    ) -> Iterator[tuple]:
        start = 0
        while start < doc_length:
            length = min(doc_length - start, self._capacity - self._offset)
            piece_score = score if self._offset else None
            yield doc_index, start, length, self._sequence, self._offset, piece_score
            start += length
            self._offset += length
            if self._offset == self._capacity:
                self._sequence, self._offset = self._sequence + 1, 0


def _pieces_to_record_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    pieces: Iterator[tuple],
) -> pa.RecordBatch:
    *int_columns, scores = zip(*pieces)
    doc_indices, starts, lengths, sequence_ids, sequence_offsets = np.array(
        int_columns, np.int64
    )
    token_starts = doc_offsets[doc_indices] + starts
    packed_ids = concat_arrays(
        (
            token_ids[start:stop]
            for start, stop in zip(token_starts, token_starts + lengths)
        ),
        "<u4",
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "score": pa.array(scores, pa.float64()),
            "ids": to_binary(packed_ids, lengths_to_offsets(lengths)),
        }
    )


@kept_by_worker
def _cached_tokenizer(definition: str) -> FragmentCache:
    vocabulary = Vocabulary(definition)

    def encode(fragments: list[str]) -> pa.Array:
        encoding = vocabulary.tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(fragments) + 1))
        return to_binary(np.array(encoding.ids, np.uint32), offsets)

    return FragmentCache(vocabulary, encode)
