"""An exact self-join of documents on the Jaccard similarity of their word n-grams."""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.arrays import concat_arrays, lengths_to_offsets
from lakemarts.llm.components import with_components
from lakemarts.llm.key_counts import BLOCK_BYTES, map_with_key_counts
from lakemarts.llm.overlaps import (
    SETS_PER_BLOCK,
    as_fraction,
    jaccard_links,
    spanning_links,
)
from lakemarts.llm.runtime import prepare_workers, materialize
from lakemarts.llm.words import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    shingle_sets,
    split_words,
)
from lakemarts.operators.joins import broadcast_if_small

_MATRIX_ROWS_SCHEMA = (
    "digest binary, size long, anchor long, elements binary, prefix array<long>"
)


def with_jaccard_components(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` from :func:`build_text_classes`.

    A text that is null or has no words has no shingles or links and uses its own id as component
    id. Long texts are not truncated, and the threshold is inclusive. Rows are compared by text
    only: duplicates are preserved and linked to each other, and rows with a null id are compared
    but never supply the component id. Existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    classes = build_text_classes(documents, doc_id, text, **options)
    components = materialize(
        classes.select("digest", "n_shingles", "component_id", "n_links")
    )
    has_words = F.col("__class.n_shingles") > 0
    row_id = F.col(doc_id).cast("long")
    return (
        _with_class(documents, text, components)
        .withColumns(
            {
                "n_shingles": F.col("__class.n_shingles"),
                "component_id": F.when(
                    has_words, F.col("__class.component_id")
                ).otherwise(row_id),
                "n_links": F.when(has_words, F.col("__class.n_links")).otherwise(0),
            }
        )
        .drop("__class")
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum id in each component.

    Texts without words are never linked and are all kept. Exactly one row is kept when rows tie
    for the minimum id, all have null ids or are exact duplicates. Long texts are not truncated,
    and other columns may have any name. Empty input produces empty output.
    """
    classes = build_text_classes(documents, doc_id, text, count_links=False, **options)
    linked_classes = classes.filter("n_links > 0 AND n_shingles > 0")
    components = materialize(linked_classes.select("digest", "root", "component_id"))
    joined = _with_class(documents, text, broadcast_if_small(components))
    min_id_rows = joined.filter(F.col(doc_id).eqNullSafe(F.col("__class.component_id")))
    by_component = min_id_rows.filter(F.col("__class").isNotNull()).groupBy(
        "__class.root"
    )
    deduplicated = by_component.agg(
        F.min_by(F.struct("*"), "__class.digest").alias("row")
    ).select("row.*")
    return (
        joined.filter(F.col("__class").isNull())
        .unionByName(deduplicated)
        .drop("__class")
    )


def build_text_classes(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per text ``digest`` with its component and its row, shingle and link counts.

    Words are split on ASCII whitespace and A-Z is lowercased; shingles are compared by 64-bit hash.
    The distinct texts form a binary text-by-shingle matrix, whose product with its transpose gives
    all pairwise overlaps. Bounds derived from set sizes prune the columns, rows and tiles that
    cannot produce a link, so the result matches the full product.

    If ``count_links`` is false, ``n_links`` only indicates whether any link exists, and the cost
    of a large group of near-duplicates is linear in its size instead of quadratic.
    """
    threshold = as_fraction(similarity)
    prepare_workers(documents.sparkSession)
    hashed_texts = documents.select(
        F.col(doc_id).cast("long").alias("id"),
        _digest(text).alias("digest"),
        F.col(text).alias("text"),
    )
    text_stats = materialize(
        hashed_texts.groupBy("digest").agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.max(F.octet_length("text")).alias("bytes"),
        )
    )

    def extract_shingles(block: pa.Table) -> list[np.ndarray]:
        words = split_words(block["text"])
        return shingle_sets(
            words.hashes, words.bounds[:-1], words.bounds[1:], shingle_words
        )

    matrix = map_with_key_counts(
        hashed_texts.drop("id"),
        text_stats.agg(F.sum("bytes")).first()[0],
        lambda block: concat_arrays(extract_shingles(block), np.uint64),
        lambda block, get_frequency_grades: _build_matrix_rows(
            block["digest"], extract_shingles(block), get_frequency_grades, threshold
        ),
        _MATRIX_ROWS_SCHEMA,
        block_bytes,
    )
    matrix = materialize(
        matrix.join(text_stats, "digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    candidates = matrix.filter("anchor IS NOT NULL").withColumn(
        "probes", _prefix_probes(threshold)
    )
    classes = matrix.selectExpr(
        "node", "digest", "first_id", "copies", "size AS n_shingles"
    )
    find_links = jaccard_links if count_links else spanning_links
    return with_components(classes, find_links(candidates, threshold, sets_per_block))


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _with_class(documents: DataFrame, text: str, classes: DataFrame) -> DataFrame:
    """Add the ``__class`` struct. Hashing before the join avoids shuffling unused text."""
    hashed_documents = documents.drop("__class").withColumn("__digest", _digest(text))
    classes = classes.select(F.struct("*").alias("__class"))
    return hashed_documents.join(
        classes, F.expr("__digest = __class.digest"), "left"
    ).drop("__digest")


def _build_matrix_rows(
    digests: pa.ChunkedArray,
    sets: list[np.ndarray],
    get_frequency_grades: Callable[[np.ndarray], np.ndarray],
    threshold: Fraction,
) -> pa.Table:
    """Build matrix rows, pruning shingles unique to one text and then sets too sparse to match.

    A set of size n must share ceil(t * n) shingles with any match. With shingles sorted rarest
    first, the first shared one must be in the ``prefix``: all but the last ceil(t * n) - 1.
    """
    sizes = [len(shingles) for shingles in sets]
    grades_by_set = np.split(
        get_frequency_grades(concat_arrays(sets, np.uint64)),
        lengths_to_offsets(sizes)[1:-1],
    )

    def prune_row(shingles: np.ndarray, frequency_grades: np.ndarray) -> tuple:
        slack = np.count_nonzero(frequency_grades) - max(
            1, math.ceil(threshold * len(shingles))
        )
        if slack < 0:
            return None, None, None
        shared = shingles[frequency_grades > 0].view(np.int64)
        prefix_indices = np.argsort(
            frequency_grades[frequency_grades > 0], kind="stable"
        )[: slack + 1]
        return shared[0], shared.tobytes(), shared[prefix_indices]

    anchors, elements, prefixes = zip(*map(prune_row, sets, grades_by_set))
    return pa.table(
        {
            "digest": digests,
            "size": sizes,
            "anchor": pa.array(anchors, pa.int64()),
            "elements": pa.array(elements, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _prefix_probes(threshold: Fraction) -> Column:
    """Pair each prefix shingle with the maximum size of a match that first overlaps at it.

    This is a positional filter: the overlap is limited to the shingles from that position onward,
    and must be at least t/(1+t) of the two sets' combined size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator} + cardinality(prefix) - 1 - position"
    max_size = f"({max_overlap}) * {numerator + denominator} DIV {numerator} - size"
    return F.expr(
        f"transform(prefix, (key, position) -> struct(key, {max_size} AS largest))"
    )
