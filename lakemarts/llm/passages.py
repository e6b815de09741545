"""Remove long passages that are exact or near duplicates of text in an earlier document."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lakemarts.llm.arrays import (
    from_binary,
    concat_arrays,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    run_offsets,
    to_binary,
)
from lakemarts.llm.components import with_components
from lakemarts.llm.key_counts import BLOCK_BYTES, map_with_key_counts
from lakemarts.llm.minhash import Banding, window_minima
from lakemarts.llm.overlaps import SETS_PER_BLOCK, as_fraction, spanning_links
from lakemarts.llm.runtime import (
    block_count,
    repartition_blocks_round_robin,
    prepare_workers,
    materialize,
)
from lakemarts.llm.words import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    ngram_hashes,
    shingle_sets,
    split_words,
)
from lakemarts.operators.joins import broadcast_if_small

MIN_WORDS = 50
RECALL = 0.99

_CANDIDATES_SCHEMA = (
    "doc_id long, version long, windows binary, paragraphs array<struct<start: long, stop: long,"
    " digest: binary, size: long, anchor: long, elements: binary, bands: array<long>>>"
)
_SPANS_SCHEMA = "doc_id long, version long, start long, stop long"
_WINDOW_DTYPE = np.dtype([("hash", "u8"), ("bucket", "u4"), ("start", "u4")])
_OWNER_DTYPE = np.dtype([("doc_id", "i8"), ("version", "i8"), ("is_repeat", "?")])
_WINDOWS_PER_TASK = 400_000
_NEWLINE = ord("\n")


def remove_repeated_passages(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from ``text``.

    Adds or replaces the columns ``removed_words`` and ``removed_spans`` (zero-based word ranges in
    the original text). Whitespace after a passage is also removed, but separate lines stay
    separate. Texts without duplicates, null or empty texts, and rows with a null id are returned
    byte for byte; a fully duplicated text becomes empty. Texts are searched without truncation.
    No rows are dropped, rows with the same id are never deduplicated against each other, and
    empty input yields empty output.
    """
    duplicates_df = find_duplicate_passages(documents, doc_id, text, **options)
    spans_df = materialize(duplicates_df.toDF("__id", "__version", "__spans"))
    join_condition = (F.col(doc_id) == F.col("__id")) & (
        F.xxhash64(text) == F.col("__version")
    )
    has_duplicates = F.col("__spans").isNotNull()
    # Spark would inline a deterministic UDF into any downstream filter on the text. That evaluates
    # it twice and doubles the number of Python workers, which the executor then keeps alive.
    remove_spans_udf = F.arrow_udf(_remove_spans, "string").asNondeterministic()
    cleaned_text = remove_spans_udf(F.when(has_duplicates, F.col(text)), "__spans")
    removed_spans = F.coalesce("__spans", F.array())
    removed_words = F.aggregate(
        removed_spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    output_columns = {
        text: F.coalesce(cleaned_text, text),
        "removed_words": removed_words,
        "removed_spans": removed_spans,
    }
    joined_df = documents.drop(*spans_df.columns).join(
        broadcast_if_small(spans_df), join_condition, "left"
    )
    return joined_df.withColumns(output_columns).drop(*spans_df.columns)


def find_duplicate_passages(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the ``doc_id``, text hash and word ``spans`` of each document with duplicate passages.

    A paragraph is a line of at least ``min_words`` words. Its MinHash bands are tuned so that a
    pair at ``similarity`` collides with probability ``recall``. Candidates are verified by exact
    Jaccard similarity, and each connected component is kept only in its earliest document.

    A passage may also be part of a line or span several short lines, so each sliding window of
    ``min_words`` words also gets one MinHash, and colliding windows are verified by a hash of all
    their words. This finds every exact duplicate of that length. The occurrence in the document
    with the smallest id is kept.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("a shingle must have between one and min_words words")
    threshold = as_fraction(similarity)
    spark = documents.sparkSession
    prepare_workers(spark)
    config = _DedupConfig(min_words, shingle_words, Banding.tuned(similarity, recall))
    texts_df = (
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
        )
        .dropna()
        .withColumn("version", F.xxhash64("text"))
        .withColumn("digest", F.concat_ws(" ", "doc_id", "version"))
    )
    candidates_df = map_with_key_counts(
        texts_df,
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0],
        lambda block: _Signatures(block, config).keys,
        lambda block, lookup_grades: _Signatures(block, config).colliding(
            lookup_grades
        ),
        _CANDIDATES_SCHEMA,
        block_bytes,
    )
    candidates_df = materialize(
        candidates_df.withColumn("window_bytes", F.octet_length("windows"))
    )
    paragraph_spans_df = _find_near_duplicate_paragraphs(
        candidates_df, threshold, sets_per_block
    )
    return _merged(
        paragraph_spans_df.unionByName(
            _find_duplicate_windows(candidates_df, min_words)
        )
    )


@dataclass(frozen=True)
class _DedupConfig:
    min_words: int
    shingle_words: int
    banding: Banding


class _Signatures:
    """MinHash keys for the paragraphs and sliding windows in one block of documents."""

    def __init__(self, block: pa.Table, config: _DedupConfig) -> None:
        self._block, self._rules = block, config
        words = self._words = split_words(block["text"])
        self._owners = words.owners

        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == _NEWLINE)
        )
        line_offsets = np.union1d(line_starts, words.bounds)
        long_lines = np.flatnonzero(np.diff(line_offsets) >= config.min_words)
        self._starts = line_offsets[long_lines]
        self._stops = line_offsets[long_lines + 1]
        shingle_counts = self._stops - self._starts - config.shingle_words + 1
        shingles = ngram_hashes(words.hashes, config.shingle_words)[
            concat_ranges(self._starts, shingle_counts)
        ]
        self._bands = config.banding.keys(shingles, lengths_to_offsets(shingle_counts))

        # Half-window shingles rarely match by chance, and adjacent windows tend to share a minimum.
        minima = window_minima(
            words.hashes, config.min_words, math.ceil(config.min_words / 2)
        )
        self._windows = concat_ranges(
            words.bounds[:-1], (words.counts - config.min_words + 1).clip(0)
        )
        self._minima = minima[self._windows]
        self._runs = run_offsets(self._minima, self._owners[self._windows])

    @cached_property
    def keys(self) -> np.ndarray:
        """All paragraph band keys, followed by one key per run of windows with the same MinHash."""
        return np.concatenate(
            [self._bands.ravel(), mix64(self._minima[self._runs[:-1]])]
        )

    def colliding(self, lookup_grades: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
        """Return each document's paragraphs and windows with colliding keys, for verification."""
        band_grades, run_grades = np.split(lookup_grades(self.keys), [self._bands.size])
        windows, window_offsets = self._colliding_windows(
            np.repeat(run_grades > 0, np.diff(self._runs))
        )
        paragraphs, paragraph_offsets = self._colliding_paragraphs(
            band_grades.reshape(self._bands.shape)
        )
        table = self._block.select(["doc_id", "version"])
        table = table.append_column("windows", to_binary(windows, window_offsets))
        table = table.append_column("paragraphs", _lists(paragraphs, paragraph_offsets))
        return table.filter(np.diff(window_offsets + paragraph_offsets) > 0)

    def _colliding_windows(
        self, has_collision: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = self._words
        starts = self._windows[has_collision]
        windows = np.empty(len(starts), _WINDOW_DTYPE)
        windows["hash"] = ngram_hashes(words.hashes, self._rules.min_words)[starts]
        windows["bucket"] = self._minima[has_collision].astype(np.uint32)
        windows["start"] = starts - words.bounds[self._owners[starts]]
        return windows, np.searchsorted(starts, words.bounds)

    def _colliding_paragraphs(self, grades: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        words = self._words
        collision_counts = np.count_nonzero(grades, axis=1)
        # Anchor each paragraph on its largest LSH bucket to colocate near-duplicates in few blocks.
        anchors = self._bands[np.arange(len(grades)), grades.argmax(axis=1)]
        starts = self._starts[collision_counts > 0]
        stops = self._stops[collision_counts > 0]
        sets = shingle_sets(words.hashes, starts, stops, self._rules.shingle_words)
        elements = concat_arrays(sets, np.uint64)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        doc_starts = words.bounds[self._owners[starts]]
        fields = {
            "start": starts - doc_starts,
            "stop": stops - doc_starts,
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "size": np.diff(offsets),
            "anchor": anchors[collision_counts > 0].view(np.int64),
            "elements": to_binary(elements, offsets),
            "bands": _lists(
                self._bands[grades > 0].view(np.int64),
                lengths_to_offsets(collision_counts[collision_counts > 0]),
            ),
        }
        return pa.record_batch(fields).to_struct_array(), np.searchsorted(
            starts, words.bounds
        )


def _find_near_duplicate_paragraphs(
    candidates_df: DataFrame, threshold: Fraction, sets_per_block: int
) -> DataFrame:
    """Return the paragraphs that share a connected component with one in an earlier document."""
    paragraphs_df = candidates_df.select("doc_id", "version", F.inline("paragraphs"))
    distinct_sets_df = materialize(
        paragraphs_df.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("size", "anchor", "elements", "bands")
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    max_candidate_size = F.expr(
        f"size * {threshold.denominator} DIV {threshold.numerator}"
    ).alias("largest")
    probes = F.transform(
        "bands", lambda band: F.struct(band.alias("key"), max_candidate_size)
    )
    links_df = spanning_links(
        distinct_sets_df.withColumn("probes", probes), threshold, sets_per_block
    )
    components_df = with_components(
        distinct_sets_df.select("node", "digest", "first_id", "copies"), links_df
    )
    duplicates_df = paragraphs_df.join(components_df, "digest").filter(
        "doc_id > component_id"
    )
    return duplicates_df.select("doc_id", "version", "start", "stop")


def _find_duplicate_windows(candidates_df: DataFrame, window_words: int) -> DataFrame:
    """Return spans of consecutive windows that have exact duplicates in an earlier document."""
    (total_bytes,) = candidates_df.agg(F.sum("window_bytes")).first()
    num_tasks = block_count(
        candidates_df.sparkSession,
        total_bytes,
        _WINDOWS_PER_TASK * _WINDOW_DTYPE.itemsize,
    )

    def find_duplicate_spans(table: pa.Table) -> pa.Table:
        windows, _ = from_binary(table["windows"], _WINDOW_DTYPE)
        owners, _ = from_binary(table["owners"], _OWNER_DTYPE)
        is_duplicate = owners["is_repeat"] | _has_earlier_copy(
            windows["hash"], owners["doc_id"]
        )
        owners, starts = owners[is_duplicate], windows["start"][is_duplicate].astype(
            np.int64
        )
        span_offsets = run_offsets(
            owners["doc_id"], owners["version"], starts - np.arange(len(starts))
        )
        first_indices = span_offsets[:-1]
        last_indices = span_offsets[1:] - 1
        key_columns = {
            name: owners[name][first_indices] for name in ("doc_id", "version")
        }
        return pa.table(
            key_columns
            | {
                "start": starts[first_indices],
                "stop": starts[last_indices] + window_words,
            }
        )

    windows_df = candidates_df.select("doc_id", "version", "windows").mapInArrow(
        partial(_partition_windows, tasks=num_tasks),
        "task int, windows binary, owners binary",
    )
    return (
        repartition_blocks_round_robin(windows_df, "task", num_tasks)
        .groupBy("task")
        .applyInArrow(find_duplicate_spans, _SPANS_SCHEMA)
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], tasks: int
) -> Iterator[pa.RecordBatch]:
    """Assign identical windows to the same task.

    Duplicates already detected within a batch are partitioned by document instead, to limit skew.
    """
    for batch in rebatch_by_size(
        batches, "windows", _WINDOWS_PER_TASK * _WINDOW_DTYPE.itemsize
    ):
        windows, offsets = from_binary(batch["windows"], _WINDOW_DTYPE)
        owners = np.empty(len(windows), _OWNER_DTYPE)
        for name in ("doc_id", "version"):
            owners[name] = np.repeat(batch[name].to_numpy(), np.diff(offsets))
        owners["is_repeat"] = _has_earlier_copy(windows["hash"], owners["doc_id"])
        doc_id_hashes = mix64(owners["doc_id"].astype(np.uint64))
        task_ids = np.where(
            owners["is_repeat"], doc_id_hashes, windows["bucket"]
        ) % np.uint64(tasks)
        order = np.argsort(task_ids.astype(np.min_scalar_type(tasks)), kind="stable")
        task_offsets = run_offsets(task_ids[order])
        yield pa.record_batch(
            {
                "task": task_ids[order[task_offsets[:-1]]].astype(np.int32),
                "windows": to_binary(windows[order], task_offsets),
                "owners": to_binary(owners[order], task_offsets),
            }
        )


def _has_earlier_copy(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    hash_offsets = run_offsets(hashes[order])
    ordered_ids = doc_ids[order]
    is_duplicate = np.empty(len(ordered_ids), bool)
    is_duplicate[order] = ordered_ids > np.repeat(
        np.minimum.reduceat(ordered_ids, hash_offsets[:-1]), np.diff(hash_offsets)
    )
    return is_duplicate


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    key_columns = ("doc_id", "version")
    window_spec = Window.partitionBy(*key_columns).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_stop)
        .withColumn("passage", F.count_if("follows_gap").over(window_spec))
        .groupBy(*key_columns, "passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, (_, offsets) = split_words(texts), from_binary(texts)
    data = words.data.tobytes()

    def remove_row_spans(row: int, row_spans: list[dict]) -> bytes:
        doc_start, doc_stop = words.bounds[row : row + 2]
        segments, position = [], offsets[row]
        for span in row_spans:
            start = doc_start + span["start"]
            stop = doc_start + span["stop"]
            byte_start = words.ends[start - 1] if start > doc_start else position
            byte_stop = words.starts[stop] if stop < doc_stop else offsets[row + 1]
            segments.append(data[position:byte_start])
            if doc_start < start and stop < doc_stop:
                separator = data[byte_start : words.starts[start]]
                segments.append(
                    b"\n"
                    if b"\n" not in separator and b"\n" in data[byte_start:byte_stop]
                    else separator
                )
            position = byte_stop
        return b"".join(segments) + data[position : offsets[row + 1]]

    results = [
        row_spans and remove_row_spans(row, row_spans)
        for row, row_spans in enumerate(spans.to_pylist())
    ]
    return pa.array(results, pa.binary()).view(pa.string())


def _lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
