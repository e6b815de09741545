"""Corpus-wide BM25 statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemarts.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
)
from lakemarts.llm.words import PUNCTUATION_TRANSLATION, split_words

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Document frequencies are bucketed by the high bits of the term hash, capping the table at 8 MB.
_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_NUM_STRIPS = 64
# Each posting is packed into one integer: the term hash with the document index in its low bits.
_DOCUMENT_MASK = np.uint64((1 << 24) - 1)


class Postings:
    """Term frequencies for a batch of documents, sorted by term and then by document."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        occurrences = np.sort(
            (words.hashes & ~_DOCUMENT_MASK) | words.owners.view(np.uint64)
        )
        offsets = run_offsets(occurrences)
        packed_postings = occurrences[offsets[:-1]]
        self.terms = packed_postings & ~_DOCUMENT_MASK
        self.documents = (packed_postings & _DOCUMENT_MASK).view(np.int64)
        self.frequencies = np.diff(offsets)
        self.lengths = words.counts


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide counts required for BM25 scoring."""

    bucket_frequencies: np.ndarray
    documents: int
    words: int
    text_bytes: int

    def document_frequencies(self, terms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each term's document frequency."""
        return self.bucket_frequencies[_term_buckets(terms)]

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its document's BM25 score for a matching query."""
        doc_freqs = np.minimum(
            self.document_frequencies(postings.terms), self.documents
        )
        idf = np.log((self.documents + 1) / (doc_freqs + 0.5))
        length_norms = K1 * (
            1 - B + B * postings.lengths * (self.documents / max(self.words, 1))
        )
        term_freqs = postings.frequencies
        return (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[postings.documents])
        )


def compute_corpus_statistics(texts_df: DataFrame) -> CorpusStatistics:
    """Compute statistics over ``text``. Each task emits a fixed-size count array in chunks."""
    schema = "strip int, counts binary"
    counts_df = (
        texts_df.mapInArrow(_compute_partial_counts, schema)
        .groupBy("strip")
        .applyInArrow(_merge_partial_counts, schema)
    )
    packed_counts = b"".join(counts for _, counts in sorted(counts_df.collect()))
    totals = (
        np.frombuffer(packed_counts, np.int64)
        if packed_counts
        else np.zeros(_BUCKETS + 3, np.int64)
    )
    return CorpusStatistics(totals[:_BUCKETS], *totals[_BUCKETS:].tolist())


class ShardIndex:
    """An inverted index over one shard of documents, scored with corpus-wide statistics."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        postings = Postings(texts)
        self._size = len(texts)
        self._documents = postings.documents
        self._weights = statistics.weights(postings)
        self._lists = run_offsets(postings.terms)
        # The forward index only needs terms that occur in more than one document.
        doc_freqs = np.diff(self._lists)
        shared_terms = np.flatnonzero(doc_freqs > 1)
        doc_indices = self._documents[
            concat_ranges(self._lists[shared_terms], doc_freqs[shared_terms])
        ]
        doc_order = np.argsort(
            doc_indices.astype(np.min_scalar_type(self._size)), kind="stable"
        )
        self._terms = np.repeat(shared_terms, doc_freqs[shared_terms])[doc_order]
        self._term_bounds = lengths_to_offsets(
            np.bincount(doc_indices, minlength=self._size)
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every other document's BM25 score, using all terms in ``query_doc`` as the query."""
        terms = self._terms[
            self._term_bounds[query_doc] : self._term_bounds[query_doc + 1]
        ]
        starts = self._lists[terms]
        hits = concat_ranges(starts, self._lists[terms + 1] - starts)
        return np.bincount(
            self._documents[hits], self._weights[hits], self._size
        ).astype(float)


def _term_buckets(terms: np.ndarray) -> np.ndarray:
    return (terms >> (64 - _BUCKET_BITS)).view(np.int64)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS + 3, np.int64)
    for batch in batches:
        postings = Postings(batch["text"])
        np.add.at(counts, _term_buckets(postings.terms), 1)
        counts[_BUCKETS:] += (
            len(batch),
            postings.lengths.sum(),
            len(from_binary(batch["text"])[0]),
        )
    if counts.any():
        offsets = np.linspace(0, len(counts), _NUM_STRIPS + 1, dtype=np.int64)
        strip_ids = np.arange(_NUM_STRIPS, dtype=np.int32)
        yield pa.record_batch(
            {"strip": strip_ids, "counts": to_binary(counts, offsets)}
        )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = 0
    for batch in batches:
        totals += (
            from_binary(batch["counts"], np.int64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    yield pa.record_batch({"strip": batch["strip"][:1], "counts": [totals.tobytes()]})
