"""Compute corpus-wide key frequencies for each block of texts.

Most shingles and band hashes occur once and cannot produce a match. Identifying them is the
expensive step of a similarity search, so it is done without document ids: a block shuffles each
distinct key once, as four bytes plus a count, and receives one byte in response. This also limits
skew: a hot key found in a third of all documents costs its counting task only one entry per block.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.arrays import from_binary, run_offsets, to_binary
from lakemarts.llm.runtime import (
    block_count,
    repartition_blocks_round_robin,
    release_worker_memory,
)

BLOCK_BYTES = 6 << 20

_MAX_SCALED_BLOCK_BYTES = 96 << 20
_TEXT_BYTES_PER_MESSAGE = 100
_DIGEST_CACHE_SIZE = 1 << 19
_GRADES_PER_DOUBLING = 6


def map_with_key_counts(
    df: DataFrame,
    text_bytes: int | None,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform_block: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate ``df`` on the ``digest`` column and apply ``transform_block`` to each block.

    ``extract_keys`` returns a block's keys as uniformly distributed 64-bit hashes.
    ``transform_block`` receives the block and a function that maps that same key array to
    frequency grades: 0 for a key that occurs once in the corpus, otherwise a log-scaled count.
    """
    # With too many blocks, each block-to-block message would carry at most about one key. Above
    # roughly 400 GB, scale block size with the square root of corpus size to keep about a dozen.
    scaled_block_bytes = min(
        math.isqrt((text_bytes or 0) * _TEXT_BYTES_PER_MESSAGE), _MAX_SCALED_BLOCK_BYTES
    )
    num_blocks = block_count(
        df.sparkSession, text_bytes, max(block_bytes, scaled_block_bytes)
    )

    def build_count_requests(table: pa.Table) -> pa.Table:
        release_worker_memory()
        keys = np.sort(extract_keys(table))
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        # Range-partition on the high 32 bits, which preserves key order; send only the low 32 bits.
        counter_ids = (((keys >> 32) * np.uint64(num_blocks)) >> 32).astype(np.int32)
        counter_offsets = run_offsets(counter_ids)
        return pa.table(
            {
                "asker": np.full(
                    len(counter_offsets) - 1, table["block"][0].as_py(), np.int32
                ),
                "counter": counter_ids[counter_offsets[:-1]],
                "keys": to_binary(keys.astype(np.uint32), counter_offsets),
                "counts": to_binary(
                    np.diff(key_offsets).clip(max=0xFFFF).astype(np.uint16),
                    counter_offsets,
                ),
            }
        )

    def process_block(table: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_grades(keys: np.ndarray) -> np.ndarray:
            grades_by_key, _ = from_binary(responses.sort_by("counter")["grades"])
            order = np.argsort(keys)
            grades = np.empty(len(keys), np.uint8)
            grades[order] = np.repeat(grades_by_key, np.diff(run_offsets(keys[order])))
            return grades

        release_worker_memory()
        return transform_block(table, lookup_grades)

    block_id = F.pmod(F.xxhash64("digest"), F.lit(num_blocks)).cast("int")
    prefiltered_df = df.mapInArrow(_drop_recent_duplicates, df.schema)
    partitioned_df = repartition_blocks_round_robin(
        prefiltered_df.withColumn("block", block_id), "block", num_blocks
    )
    by_block = partitioned_df.dropDuplicates(["block", "digest"]).groupBy("block")
    requests_df = by_block.applyInArrow(
        build_count_requests, "asker int, counter int, keys binary, counts binary"
    )
    by_counter = repartition_blocks_round_robin(
        requests_df, "counter", num_blocks
    ).groupBy("counter")
    responses_df = by_counter.applyInArrow(
        _resolve_count_requests, "asker int, counter int, grades binary"
    )
    by_requester = repartition_blocks_round_robin(
        responses_df, "asker", num_blocks
    ).groupBy("asker")
    return by_block.cogroup(by_requester).applyInArrow(process_block, schema)


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    keys, offsets = from_binary(questions["keys"], np.uint32)
    counts, _ = from_binary(questions["counts"], np.uint16)
    indexed_keys = np.sort(
        (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    key_offsets = run_offsets(indexed_keys >> 32)
    totals = np.add.reduceat(counts[order], key_offsets[:-1], dtype=np.int64)
    grades_by_key = (
        np.ceil(_GRADES_PER_DOUBLING * np.log2(totals)).clip(max=0xFF).astype(np.uint8)
    )
    grades = np.empty(len(keys), np.uint8)
    grades[order] = np.repeat(grades_by_key, np.diff(key_offsets))
    routing_columns = questions.select(["asker", "counter"])
    return routing_columns.append_column("grades", to_binary(grades, offsets))


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop recently seen digests before the shuffle to avoid skew from large duplicate groups."""
    release_worker_memory()
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        index_by_digest = {
            d: i for i, d in enumerate(batch["digest"].to_pylist()) if d not in seen
        }
        seen.update(index_by_digest)
        yield batch.take(pa.array(index_by_digest.values(), pa.int64()))
