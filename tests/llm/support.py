"""Synthetic texts and brute-force reference implementations for testing corpus operators."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from lakemarts.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lakemarts.llm.vocabulary import tokenizer_file
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for text splitting, normalisation and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's 12,345.6 o'clock;  she'll  say\n\n\nDON'T!?  ",
    "a  <|endoftext|>\n\n<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|>",
    "é é İstanbul ΟΔΟΣ ß ﬁn",
    "no  break  x   y 　　z \u0085 w \x1c v",
    "日本語のテキスト 🙂👩‍👩‍👧 \x00 nul",
    "a" * 3000,
    "thether" * 400 + " end",
    "ends in a blank ",
    "starts here",
]


def tokenizers():
    return [tokenizer_file(BYTE_TOKENIZER), tokenizer_file(WORD_TOKENIZER)]


def documents(spark, texts, num_partitions=3):
    """Build a repartitioned documents DataFrame from texts or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df, *names):
    return df.withColumns({name: F.lit(f"my {name}") for name in names})


def random_words(seed, length, vocabulary=100_000):
    """Generate a reproducible list of synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words, seed, num_replacements):
    """Return a copy of ``words`` with new words at ``num_replacements`` random positions."""
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return words


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def shingles_of(words, length=5):
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def similar_pairs(sets, threshold_percent=75):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def connected_components(num_nodes, edges):
    """For each node in ``range(num_nodes)``, return the smallest node ID in its component."""
    component_ids = list(range(num_nodes))
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids


def degrees(num_nodes, edges):
    endpoints = [endpoint for edge in edges for endpoint in edge]
    return [endpoints.count(node) for node in range(num_nodes)]
