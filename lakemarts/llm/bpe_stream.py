"""Streaming BPE encoding and decoding with bounded state.

The lookahead bound follows Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import codecs
import math
from array import array
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.runtime import kept_by_worker, prepare_workers
from lakemarts.llm.vocabulary import (
    FragmentCache,
    Vocabulary,
    read_tokenizer_definition,
)

_IDS_PER_STEP = 4096
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}


def with_token_ids(
    documents: DataFrame, tokenizer: str, text: str = "text", out: str = "ids"
) -> DataFrame:
    """Add a column of token ids, encoded with the ``tokenizer.json`` at ``tokenizer``.

    No BOS or EOS token is added; special tokens in the text are mapped to their ids. Null and
    empty texts produce an empty array, and long texts are not truncated. All rows, including
    duplicates, and all other columns are preserved; an existing ``out`` column is overwritten.
    Empty input produces empty output. Does not shuffle.
    """
    definition = _prepare_tokenizer(documents, tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(definition, texts)

    return documents.withColumn(out, encode(text))


def with_decoded_text(
    df: DataFrame,
    tokenizer: str,
    ids: str = "ids",
    out: str = "decoded",
    readable: bool = False,
) -> DataFrame:
    """Add a column of text decoded from each array of token ids, including special tokens.

    If the tokenizer defines no decoder, the raw tokens are joined with spaces; set ``readable`` to
    restore bytes and word boundaries regardless. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _prepare_tokenizer(df, tokenizer)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(definition, id_lists, readable)

    return df.withColumn(out, decode(ids))


def with_round_trip(
    documents: DataFrame, tokenizer: str, text: str = "text", out: str = "round_trip"
) -> DataFrame:
    """Add a struct of ``ids`` and ``decoded`` by encoding and decoding in a single UDF call."""
    definition = _prepare_tokenizer(documents, tokenizer)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = _encode(definition, texts)
        return pa.StructArray.from_arrays(
            [id_lists, _decode(definition, id_lists)], ["ids", "decoded"]
        )

    return documents.withColumn(out, encode_and_decode(text))


def required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of symbols that must follow a token before it is final.

    As merges apply in rank order, the tokenizations of a word and of its prefix differ only to the
    right of a frontier, which moves left whenever a merge crosses it. ``max_shift[token]`` bounds
    how far the frontier has moved while ``token`` is immediately to its right.
    """
    max_shift: dict[str, int] = defaultdict(int)
    merge_inputs = set()
    for left, right in vocabulary.ranks:
        if left + right in merge_inputs:
            raise ValueError(
                f"the merge list uses {left + right!r} before a merge that makes it"
            )
        merge_inputs.update((left, right))
        max_shift[left] = max(max_shift[left], max_shift[right] + len(left))
        max_shift[left + right] = max(max_shift[left + right], max_shift[left])
    # Add one for the last symbol read, which is not final because it may end the word.
    return 1 + max(max_shift.values(), default=0)


class Encoder:
    """Streaming BPE encoder that works word by word and buffers at most ``window`` symbols."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.lookahead = required_lookahead(vocabulary)
        self.window = 2 * self.lookahead + max(map(len, vocabulary.ids))
        self.pending = ""

    def feed(self, symbols: str) -> list[int]:
        """Consume more symbols of the current word and return the ids of finalised tokens."""
        ids, position = [], 0
        while len(self.pending) + len(symbols) - position > self.window:
            free_slots = self.window - len(self.pending)
            self.pending += symbols[position : position + free_slots]
            position += free_slots
            consumed = 0
            for token in self._merged(list(self.pending)):
                if consumed + len(token) > self.window - self.lookahead:
                    break
                consumed += len(token)
                ids.append(self._vocabulary.ids[token])
            self.pending = self.pending[consumed:]
        self.pending += symbols[position:]
        return ids

    def end_word(self) -> list[int]:
        """Flush the buffer and return the remaining ids of the current word."""
        tokens, self.pending = list(self.pending), ""
        if tokens:
            tokens[-1] += self._vocabulary.word_end
        return list(map(self._vocabulary.ids.__getitem__, self._merged(tokens)))

    def _merged(self, tokens: list[str]) -> list[str]:
        get_rank = self._vocabulary.ranks.get
        no_merge = math.inf
        ranks = [get_rank(pair, no_merge) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != no_merge:
            index = 0
            while min_rank in ranks[index:]:
                index = ranks.index(min_rank, index)
                merged = tokens[index] = tokens[index] + tokens.pop(index + 1)
                del ranks[index]
                if index:
                    ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge)
                if index < len(ranks):
                    ranks[index] = get_rank((merged, tokens[index + 1]), no_merge)
        return tokens


class Decoder:
    """Streaming BPE decoder that buffers up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        restores_bytes = readable or vocabulary.decodes_bytes
        self._separator = b"" if restores_bytes else b" "
        # Out-of-vocabulary ids map to the last entry, which is empty.
        self._pieces = np.full(max(vocabulary.ids.values()) + 2, b"", object)
        for token, token_id in vocabulary.ids.items():
            piece = token.encode()
            if restores_bytes and all(symbol in _BYTE_OF_SYMBOL for symbol in token):
                piece = bytes(map(_BYTE_OF_SYMBOL.get, token))
            if readable and vocabulary.word_end and token.endswith(vocabulary.word_end):
                piece = piece.removesuffix(vocabulary.word_end.encode()) + b" "
            self._pieces[token_id] = self._separator + piece
        self.pending = b""
        self._started = False

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the fully decoded characters."""
        data = b"".join(self._pieces[np.clip(ids, -1, len(self._pieces) - 1)].tolist())
        if data and not self._started:
            data, self._started = data.removeprefix(self._separator), True
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def end_text(self) -> str:
        """Flush any incomplete character as U+FFFD and reset for the next text."""
        remaining, self.pending, self._started = self.pending, b"", False
        return remaining.decode(errors="replace")


def _prepare_tokenizer(df: DataFrame, tokenizer: str) -> str:
    prepare_workers(df.sparkSession)
    return read_tokenizer_definition(tokenizer)


def _encode(definition: str, texts: pa.Array) -> pa.ListArray:
    ids, offsets = _cached_encoder(definition).ids(texts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view(np.int32))


def _decode(
    definition: str, id_lists: pa.ListArray, readable: bool = False
) -> pa.Array:
    decoder = _decoder(definition, readable)
    all_ids = id_lists.values.fill_null(-1).to_numpy()

    def decode_ids(ids: np.ndarray) -> str:
        batches = (
            ids[i : i + _IDS_PER_STEP] for i in range(0, len(ids), _IDS_PER_STEP)
        )
        return "".join(map(decoder.feed, batches)) + decoder.end_text()

    spans = pairwise(id_lists.offsets.to_pylist())
    return pa.array(
        [decode_ids(all_ids[start:stop]) for start, stop in spans], pa.string()
    )


@kept_by_worker
def _cached_encoder(definition: str) -> FragmentCache:
    vocabulary = Vocabulary(definition)
    encoder = Encoder(vocabulary)

    def encode(fragment: str) -> bytes:
        ids = []
        for word, is_special in vocabulary.words(fragment):
            if is_special:
                ids.append(vocabulary.added[word])
            else:
                ids += encoder.feed(word) + encoder.end_word()
        return array("I", ids).tobytes()

    return FragmentCache(
        vocabulary, lambda batch: pa.array(map(encode, batch), pa.binary())
    )


@kept_by_worker
def _decoder(definition: str, readable: bool) -> Decoder:
    return Decoder(Vocabulary(definition), readable)
