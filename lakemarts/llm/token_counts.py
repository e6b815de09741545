"""Count BPE tokens without materializing them."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.arrays import lengths_to_offsets
from lakemarts.llm.runtime import kept_by_worker, prepare_workers
from lakemarts.llm.vocabulary import (
    FragmentCache,
    Vocabulary,
    read_tokenizer_definition,
)


def with_token_count(
    documents: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens"
) -> DataFrame:
    """Add a token count column, using the ``tokenizer.json`` at the path ``tokenizer``.

    BOS and EOS tokens are not added, and a special token that appears in a text counts as one.
    Null and empty texts have 0 tokens, and long texts are never truncated. All rows, including
    duplicates, and all other columns are preserved; an existing ``out`` column is overwritten.
    Empty input gives empty output. No shuffle is required.
    """
    prepare_workers(documents.sparkSession)
    definition = read_tokenizer_definition(tokenizer)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts, text_offsets = _cached_token_counter(definition).values(texts)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[text_offsets]))

    return documents.withColumn(out, count_tokens(text))


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Apply all BPE merges and return how many were made. Mutates ``symbols``.

    The lowest-ranked adjacent pair is merged first, with ties going to the leftmost. Symbols are
    stored in a doubly linked list and candidate pairs in a heap, so a word of n symbols takes
    O(n log n). Stale heap entries are skipped when popped.
    """
    rank_of = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(rank_of, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # One sentinel serves as the neighbour of both ends, at index n and at index -1.
    symbols.append(None)
    next_idx = list(range(1, len(symbols)))
    prev_idx = list(range(-1, len(symbols) - 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if rank_of((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        num_merges += 1
        if (rank := rank_of((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := rank_of((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
    return num_merges


@kept_by_worker
def _cached_token_counter(definition: str) -> FragmentCache:
    vocabulary = Vocabulary(definition)

    def count_tokens(fragment: str) -> int:
        total = 0
        for word, is_special in vocabulary.words(fragment):
            symbols = list(word)
            symbols[-1] += vocabulary.word_end
            total += (
                1 if is_special else len(word) - count_merges(symbols, vocabulary.ranks)
            )
        return total

    return FragmentCache(
        vocabulary, lambda batch: pa.array(map(count_tokens, batch), pa.int32())
    )
