"""Byte-level BPE vocabularies, and a cache that lets a task tokenise each distinct word once."""

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakemarts.llm.arrays import from_binary, lookup_sorted, to_binary
from lakemarts.llm.words import hash_values

# Per-worker size limit for cached fragments and their values, roughly a million entries.
CACHE_BYTES = 32 << 20
_EVICTIONS_PER_RESTART = 32
_FRAGMENTS_PER_CALL = 1024

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BLANK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
_PROBE_TEXT = "It's 1st,  or\n\nnot. Ends!? x;y\tz:\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a ``tokenizer.json``. It ships with the job, so executors need no copy."""
    definition = Path(path).read_text(encoding="utf-8")
    Vocabulary(definition)
    return definition


class Vocabulary:
    """A tokenizer's merges, token ids, and normalisation and pre-tokenisation rules."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _check_supported(spec)
        self._definition = definition
        self.word_end: str = spec.pop("model").get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.decodes_bytes = spec["decoder"] is not None

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._normalise = getattr(self.tokenizer.normalizer, "normalize_str", str)
        self._split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_classes = _byte_classes(self.added)

        parts = self.fragments(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        if [word for part in parts for word in self.words(part)] != list(
            self.words(_PROBE_TEXT)
        ):
            raise ValueError(
                "the tokenizer must end its words at white space and punctuation"
            )

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        """Mapping from symbol pair to BPE merge rank. Lower ranks merge first."""
        merges = json.loads(self._definition)["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        return {tuple(pair): rank for rank, pair in enumerate(pairs)}

    @cached_property
    def ids(self) -> dict[str, int]:
        """Mapping from token to token id."""
        return self.tokenizer.get_vocab(with_added_tokens=True)

    def words(self, text: str) -> Iterator[tuple[str, bool]]:
        """Pre-tokenise text into ``(word, is_special)``. Regular words use one symbol per byte."""
        for index, part in enumerate(self._around_added.split(text)):
            if index % 2:
                yield part, True
            else:
                for word, _ in self._split(self._normalise(part)):
                    yield word, False

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed word boundaries. Return the fragments and per-text offsets.

        Splits occur before the last whitespace byte of a run, and between a letter and sentence
        punctuation. A fragment can contain several words, so boundaries that need more than two
        bytes of context to detect are skipped.
        """
        data, offsets = from_binary(texts)
        classes = np.frombuffer(data.tobytes().translate(self._byte_classes), np.uint8)
        pair_flags = classes[:-1] & (classes[1:] >> 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(pair_flags)] = (pair_flags & _BLANK) != 0
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[1 : len(pair_flags) + 1] |= (pair_flags & _LETTER) != 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


class FragmentCache:
    """A size-bounded cache of ``compute`` results, keyed by text fragment.

    Entries are stored in Arrow arrays in insertion order, with a sorted hash index. This uses a
    quarter of the memory of a dict and allows vectorised lookups for a whole batch.
    """

    def __init__(
        self, vocabulary: Vocabulary, compute: Callable[[list[str]], pa.Array]
    ) -> None:
        self._vocabulary = vocabulary
        self._compute = compute
        self._entries = self._computed(pa.array([], pa.binary()))
        self._hashes = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int32)
        self._evictions = 0

    def values(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of each fragment in order, and per-text offsets into those values."""
        fragments, text_offsets = self._vocabulary.fragments(texts)
        encoded = fragments.dictionary_encode()
        slots = self._slots_of(encoded.dictionary)
        values = self._entries["value"].take(slots).take(encoded.indices)
        if self._entries.nbytes > CACHE_BYTES:
            self._make_room()
        pa.default_memory_pool().release_unused()
        return values, text_offsets

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and per-text offsets. Values must be packed 32-bit ids."""
        values, text_offsets = self.values(texts)
        ids, fragment_offsets = from_binary(values, np.uint32)
        return ids, fragment_offsets[text_offsets]

    def _slots_of(self, keys: pa.Array) -> np.ndarray:
        """Return the cache slots of distinct ``keys``, computing and inserting any misses."""
        hashes = hash_values(keys)
        slots = lookup_sorted(self._hashes, hashes)
        hits = np.flatnonzero(slots >= 0)
        slots[hits] = self._slots[slots[hits]]
        is_collision = pc.not_equal(
            self._entries["key"].take(slots[hits]), keys.take(hits)
        )
        slots[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1

        misses = np.flatnonzero(slots < 0)
        misses = misses[np.argsort(hashes[misses])]
        slots[misses] = len(self._entries) + np.arange(len(misses))
        chunks = np.array_split(misses, 1 + len(misses) // _FRAGMENTS_PER_CALL)
        new_batches = [self._computed(keys.take(chunk)) for chunk in chunks]
        self._entries = pa.concat_batches([self._entries, *new_batches])
        insert_idx = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_idx, hashes[misses])
        self._slots = np.insert(self._slots, insert_idx, slots[misses])
        return slots

    def _computed(self, keys: pa.Array) -> pa.RecordBatch:
        fragments = [
            key.decode(errors="replace") for key in keys.to_numpy(zero_copy_only=False)
        ]
        return pa.record_batch({"key": keys, "value": self._compute(fragments)})

    def _make_room(self) -> None:
        """Evict the newest entries, since frequent words tend to be cached first.

        The whole cache is cleared periodically to adapt to topic drift.
        """
        self._evictions += 1
        num_retained = (
            len(self._entries) if self._evictions % _EVICTIONS_PER_RESTART else 0
        )
        while (
            num_retained and self._entries[:num_retained].nbytes > CACHE_BYTES * 4 // 5
        ):
            num_retained = num_retained * 9 // 10
        is_retained = self._slots < num_retained
        self._entries = self._entries[:num_retained]
        self._hashes, self._slots = self._hashes[is_retained], self._slots[is_retained]


def _byte_classes(added_tokens: Iterable[str]) -> bytes:
    """Build per-byte class flags that prevent splits inside or just before a special token."""
    special_tokens = [token.encode() for token in added_tokens]
    ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
        token[0] for token in special_tokens
    )
    return bytes(
        _BLANK * (byte in string.whitespace.encode())
        + _VISIBLE * (byte > ord(" ") and byte not in ambiguous_bytes)
        + _LETTER * (byte in string.ascii_letters.encode())
        + _STOP * (byte in b".,;:!?" and byte not in b"".join(special_tokens))
        for byte in range(256)
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"the BPE option {option} is not supported")
    for token in spec["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or re.search(r"\s", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} depends on white space"
            )
        if token["normalized"] and spec["normalizer"]:
            raise ValueError(
                f"the added token {token['content']!r} depends on normalisation"
            )
