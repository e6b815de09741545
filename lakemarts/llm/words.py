"""Tokenize batches of text into 64-bit word and shingle hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lakemarts.llm.arrays import distinct, from_binary, mix64

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LENGTH_SEED = np.uint64(0x9E3779B97F4A7C15)
# Words up to this size use vectorized hashing in 8-byte chunks; longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Translation tables for the two tokenization modes. Both lowercase ASCII letters.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are offsets into ``data``, the concatenated UTF-8 bytes of the texts.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation: bytes = WHITESPACE_TRANSLATION
) -> Words:
    """Tokenize the texts and hash each word. Null texts produce no words."""
    data, offsets = from_binary(texts)
    normalized = data.tobytes().translate(translation) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != _SPACE
    prev_in_word = np.roll(in_word, 1)
    continuation = in_word & prev_in_word
    continuation[offsets] = False
    starts = np.flatnonzero(in_word ^ continuation)
    ends = np.flatnonzero(prev_in_word ^ continuation)
    hashes = _hash_words(normalized, starts, ends - starts)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each short binary value without tokenizing or normalizing it."""
    data, offsets = from_binary(values)
    return _hash_words(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, indexed by the position of its first word."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_length += step
    return hashes


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes for each range of words.

    A range of fewer than ``length`` words yields one shingle, and an empty range yields none.
    """
    shingles = ngram_hashes(hashes, length)

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= length:
            return distinct(shingles[start : stop - length + 1])
        fallback_shingles = (
            [xxh3_64_intdigest(hashes[start:stop])] if stop > start else []
        )
        return np.array(fallback_shingles, np.uint64)

    return list(map(get_shingles, starts.tolist(), stops.tolist()))


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.view(np.uint64) * _LENGTH_SEED)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            text[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
