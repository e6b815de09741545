"""Exact Jaccard similarity join between sets, computed as a tiled sparse matrix product."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from lakemarts.llm.components import (
    LINKS_SCHEMA,
    WeightedNodes,
    find_connected_components,
    links_to_edges,
    links_to_record_batch,
    summarise_links,
)
from lakemarts.llm.runtime import release_worker_memory, shuffle_partitions, materialize
from lakemarts.operators.joins import broadcast_if_small

SETS_PER_BLOCK = 512

_ELEMENTS_PER_BLOCK = 500_000
_COLUMNS_PER_STRIP = 4096
_PRODUCTS_PER_STEP = 1 << 20
# Use dense multiplication for columns that contribute to at least 1/N of the tile's cells.
_DENSE_COLUMN_DIVISOR = 256
_TILES_PER_BATCH = 512
_TRIALS_PER_SET = 4


def as_fraction(similarity: float) -> Fraction:
    """Convert a threshold to a ratio of small integers so that pairs exactly at it still match."""
    if not 0.001 <= similarity <= 1:
        raise ValueError("the similarity must lie between 0.001 and 1")
    return Fraction(similarity).limit_denominator(1_000_000)


def jaccard_links(
    sets: DataFrame, threshold: Fraction, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Link sets that share a probe key and meet ``threshold``; see ``components.LINKS_SCHEMA``.

    Each row of ``sets`` has a unique ``node``, a ``copies`` count, a ``size`` and packed 64-bit
    ``elements``, which must include every element that may occur in another set. Each entry in
    ``probes`` has a join ``key`` and ``largest``, the maximum size of a candidate matched on it.

    Sets with the same ``anchor``, which similar sets usually share, form a block of matrix rows;
    oversized groups are split. Two blocks are compared in a tile only if their probes match, and
    only the matching rows are shuffled to it. Each set is therefore shuffled once per candidate
    block rather than once per candidate.
    """
    return _links_between_groups(_group_by_anchor(sets, sets_per_block), threshold)


def spanning_links(
    sets: DataFrame, threshold: Fraction, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return enough :func:`jaccard_links` to preserve connected components, but not link counts.

    Finding all links among n near-duplicates takes (n / ``sets_per_block``)^2 tiles. Instead, sets
    that share a hot probe key are first compared in random blocks, which connects such a group in
    linear time. A second pass computes all tiles except those within an already connected group.
    """
    probes_df = sets.select("node", "size", F.inline("probes"))
    num_blocks = _num_blocks(sets_per_block)
    hot_keys_df = materialize(
        probes_df.groupBy("key").agg(num_blocks).filter("parts > 1")
    )
    grouped_df = _group_by_anchor(sets, sets_per_block)
    if hot_keys_df.isEmpty():
        return _links_between_groups(grouped_df, threshold)

    salted_block = F.xxhash64("key", F.pmod(F.xxhash64("node", "key"), "parts")).alias(
        "block"
    )
    trial_blocks = F.slice(
        F.sort_array(F.collect_list(F.struct("key", salted_block))), 1, _TRIALS_PER_SET
    )
    trials_df = (
        probes_df.join(broadcast_if_small(hot_keys_df), "key")
        .groupBy("node")
        .agg(trial_blocks.alias("some"))
    )
    trial_sets_df = sets.join(trials_df, "node").withColumn(
        "block", F.explode("some.block")
    )
    initial_links_df = materialize(
        _compare_block_pairs(
            trial_sets_df.withColumn("other", F.col("block")), threshold
        )
    )

    components_df = materialize(
        find_connected_components(links_to_edges(initial_links_df)).join(
            sets.select("node", "size"), "node"
        )
    )
    large_components_df = materialize(
        components_df.groupBy("root").agg(num_blocks).filter("parts > 1")
    )
    connected_df = components_df.join(
        broadcast_if_small(large_components_df), "root"
    ).select("node", "root", "parts")
    grouped_df = grouped_df.join(
        broadcast_if_small(connected_df.toDF("node", "root", "root_parts")),
        "node",
        "left",
    )
    group_columns = {
        "group": F.coalesce("root", "group"),
        "parts": F.coalesce("root_parts", "parts"),
    }
    return initial_links_df.unionByName(
        _links_between_groups(grouped_df.withColumns(group_columns), threshold)
    )


@dataclass(frozen=True)
class Incidence:
    """A binary incidence matrix in compressed sparse column layout.

    ``rows[starts[j]:][:heights[j]]`` are the rows that contain the element ``columns[j]``.
    """

    row_count: int
    rows: np.ndarray
    columns: np.ndarray
    starts: np.ndarray
    heights: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[bytes]) -> "Incidence":
        """Build a matrix with one row per packed set."""
        elements = np.frombuffer(b"".join(sets), np.uint64)
        order = np.argsort(elements)
        rows = np.repeat(np.arange(len(sets)), [len(packed) // 8 for packed in sets])[
            order
        ]
        offsets = run_offsets(elements[order])
        return cls(
            len(sets),
            rows,
            elements[order[offsets[:-1]]],
            offsets[:-1],
            np.diff(offsets),
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the given columns."""
        return self.rows[concat_ranges(self.starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        matrix = np.zeros((self.row_count, len(columns)), np.float32)
        matrix[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.heights[columns]),
        ] = 1
        return matrix


def overlap_counts(left: Incidence, right: Incidence) -> np.ndarray:
    """Compute pairwise intersection sizes as ``left @ right.T``.

    Dense columns are multiplied in strips; sparse columns are accumulated entry by entry.
    """
    if left is right:
        left_cols = right_cols = np.arange(len(left.columns))
    else:
        _, left_cols, right_cols = np.intersect1d(
            left.columns, right.columns, True, True
        )
    overlaps = np.zeros((left.row_count, right.row_count), np.int64)
    product_counts = left.heights[left_cols] * right.heights[right_cols]
    is_dense = product_counts * _DENSE_COLUMN_DIVISOR >= overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    for start in range(0, len(dense_cols), _COLUMNS_PER_STRIP):
        strip = dense_cols[start : start + _COLUMNS_PER_STRIP]
        overlaps += (
            left.dense(left_cols[strip]) @ right.dense(right_cols[strip]).T
        ).astype(np.int64)

    if len(sparse_cols := np.flatnonzero(~is_dense)):
        chunk_offsets = run_offsets(
            lengths_to_offsets(product_counts[sparse_cols])[:-1] // _PRODUCTS_PER_STEP
        )
        for chunk in np.split(sparse_cols, chunk_offsets[1:-1]):
            paired_cols = np.repeat(right_cols[chunk], left.heights[left_cols[chunk]])
            left_rows = np.repeat(
                left.rows_of(left_cols[chunk]), right.heights[paired_cols]
            )
            np.add.at(
                overlaps.reshape(-1),
                left_rows * right.row_count + right.rows_of(paired_cols),
                1,
            )
    return overlaps


def _num_blocks(sets_per_block: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs."""
    fractional_blocks = F.greatest(
        F.count("*") / sets_per_block, F.sum("size") / _ELEMENTS_PER_BLOCK
    )
    return F.least(F.ceil(fractional_blocks), F.count("*")).alias("parts")


def _group_by_anchor(sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign each set to a single-block ``group`` by anchor, salting hot anchors."""
    hot_anchors_df = materialize(
        sets.groupBy("anchor").agg(_num_blocks(sets_per_block)).filter("parts > 1")
    )
    group_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "parts"))
    joined_df = sets.join(broadcast_if_small(hot_anchors_df), "anchor", "left")
    return joined_df.withColumns({"group": group_id, "parts": F.lit(1).cast("long")})


def _links_between_groups(grouped_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each set with the groups that match its probes.

    A group with multiple ``parts`` is already connected and is not compared with itself.
    """
    probes_df = grouped_df.select("node", "group", "parts", "size", F.inline("probes"))
    group_stats_df = probes_df.groupBy(
        "key", F.struct("group", "parts").alias("host")
    ).agg(
        F.count("*").alias("holders"),
        F.min("size").alias("other_size"),
        F.max("largest").alias("other_largest"),
    )
    candidate_groups_df = (
        probes_df.join(group_stats_df, "key")
        .filter("other_size <= largest AND size <= other_largest")
        .filter("group != host.group OR (holders > 1 AND parts = 1)")
        .groupBy("node")
        .agg(F.collect_set("host").alias("hosts"))
    )
    block_columns = {
        "block": F.xxhash64("group", F.pmod(F.xxhash64("node"), "parts")),
        "other": F.xxhash64("host.group", "host_part"),
    }
    candidates_df = (
        grouped_df.join(candidate_groups_df, "node")
        .withColumn("host", F.explode("hosts"))
        .withColumn(
            "host_part", F.explode(F.sequence(F.lit(0), F.col("host.parts") - 1))
        )
    )
    return _compare_block_pairs(candidates_df.withColumns(block_columns), threshold)


def _compare_block_pairs(candidates_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the sets of each (``block``, ``other``) pair with those of the reverse pair."""
    return (
        candidates_df.select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *("block", "node", "copies", "size", "elements"),
        )
        .repartition(shuffle_partitions(candidates_df.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high", "block")
        .mapInArrow(partial(_link_tiles, threshold=threshold), LINKS_SCHEMA)
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    release_worker_memory()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    summaries = (
        _link_tile(sides[0], sides[-1], threshold)
        for (low, high), tile in groupby(rows, itemgetter(0, 1))
        # Skip two-block tiles where the size filter left one side empty.
        if len(sides := [list(side) for _, side in groupby(tile, itemgetter(2))])
        > (low != high)
    )
    while chunk := list(islice(summaries, _TILES_PER_BATCH)):
        yield links_to_record_batch(np.hstack(chunk))


def _link_tile(
    left_rows: list[tuple], right_rows: list[tuple], threshold: Fraction
) -> np.ndarray:
    def unpack_rows(rows: list[tuple]) -> tuple[WeightedNodes, np.ndarray, Incidence]:
        *_, nodes, copies, sizes, elements = zip(*rows)
        return (
            WeightedNodes(np.array(nodes), np.array(copies)),
            np.array(sizes),
            Incidence.of(elements),
        )

    left, left_sizes, left_matrix = left_side = unpack_rows(left_rows)
    right, right_sizes, right_matrix = (
        left_side if right_rows is left_rows else unpack_rows(right_rows)
    )
    overlaps = overlap_counts(left_matrix, right_matrix)
    union_sizes = left_sizes[:, None] + right_sizes - overlaps
    is_linked = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    return summarise_links(is_linked, left, right)
