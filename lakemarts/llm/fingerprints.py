"""Document fingerprinting with content-defined chunking.

Boundaries follow the normalised chunking of Xia et al., "FastCDC" (2016). They depend only on the
immediately preceding bytes, so an insertion affects only nearby chunks.
"""

import binascii
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakemarts.llm.arrays import distinct, from_binary, mix64, lookup_sorted
from lakemarts.llm.runtime import prepare_workers

_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_BITS = 16
# Each chunk is packed into one integer: digest in the high 48 bits, length in the low 16.
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes and the normalisation level.

    The base boundary probability of ``1 / normal`` is divided by ``2 ** level`` below the
    ``normal`` size and multiplied by it above, which concentrates chunk sizes around ``normal``.
    """

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    level: int = 1

    def __post_init__(self) -> None:
        if (
            not _GEAR_BITS
            <= self.smallest
            <= self.normal
            <= self.largest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend from {_GEAR_BITS} to {_LENGTH_MASK} at most"
            )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield the chunk boundary offsets for each text in ``data``."""
        hashes = _gear_hashes(data)
        threshold = (1 << _GEAR_BITS) // self.normal
        find_strict = (hashes < threshold >> self.level).tobytes().find
        find_loose = (hashes < threshold << self.level).tobytes().find
        min_size = self.smallest
        normal_size = self.normal
        max_size = self.largest
        for position, end in pairwise(offsets.tolist()):
            cut_points = [position]
            while position < end:
                position = (
                    find_strict(1, position + min_size - 1, position + normal_size) + 1
                    or find_loose(1, position + normal_size, position + max_size) + 1
                    or position + max_size
                )
                cut_points.append(position)
            cut_points[-1] = end
            yield cut_points


def with_fingerprint(
    documents: DataFrame,
    text: str = "text",
    out: str = "fingerprint",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add a fingerprint column: the Base64-encoded sorted set of chunk digests and lengths.

    Identical texts have identical fingerprints. Null and empty texts produce an empty fingerprint,
    and long texts are not truncated. All rows, including duplicates, and all other columns are
    preserved; an existing ``out`` column is overwritten. Empty input produces empty output. Does
    not shuffle.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        data, offsets = from_binary(texts)
        content = data.tobytes()
        fingerprints = (
            _encoded(content, cut_points)
            for cut_points in chunking.boundaries(data, offsets)
        )
        return pa.array(fingerprints, pa.string(), size=len(texts))

    return documents.withColumn(out, fingerprint(text))


def with_containment(
    df: DataFrame, part: str, whole: str, out: str = "containment"
) -> DataFrame:
    """Add the fraction of fingerprint ``part`` contained in ``whole``, weighted by chunk length.

    Null fingerprints are treated as empty. An empty ``part`` scores 1 if ``whole`` is also empty
    and 0 otherwise.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("double")
    def containment(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        return pa.array(
            map(_containment_score, parts.to_pylist(), wholes.to_pylist()), pa.float64()
        )

    return df.withColumn(out, containment(part, whole))


def decode_fingerprint(fingerprint: str | None) -> np.ndarray:
    """Decode a fingerprint into sorted integers whose low 16 bits hold the chunk length."""
    return np.frombuffer(binascii.a2b_base64(fingerprint or ""), "<u8")


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + gear[byte]`` at each byte by window doubling."""
    hashes, window_size = _GEAR[data], 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _encoded(content: bytes, cut_points: list[int]) -> bytes:
    chunks = [
        xxh3_64_intdigest(content[start:stop]) & ~_LENGTH_MASK | stop - start
        for start, stop in pairwise(cut_points)
    ]
    return binascii.b2a_base64(distinct(np.array(chunks, "<u8")), newline=False)


def _containment_score(part: str | None, whole: str | None) -> float:
    if not part:
        return float(not whole)
    chunks = decode_fingerprint(part)
    lengths = chunks & _LENGTH_MASK
    return (
        lengths[lookup_sorted(decode_fingerprint(whole), chunks) >= 0].sum()
        / lengths.sum()
    )
