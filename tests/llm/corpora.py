"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from locusflow.runtime.frames import create_local_dataframe

NON_WHITESPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "row size n_words score marks spans twin slot pool copies fingerprint blob words language "
    "toxic draw findings key repeat identity item_ids component_id _1 row.text"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\0b \0 c d e f K İ 😀 ÄÖ",
    "x" * 70_000,
]


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, n_words, vocab_size=5000):
    return [
        f"w{rng.randrange(vocab_size)}" + "ing" * rng.choice([0] * 9 + [5])
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words, n_edits):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1), 20)
    return words


def assign_random_ids(rng: random.Random, texts):
    """Pair each text with a unique random ID, which may be negative or exceed 32 bits."""
    ids = rng.sample(range(-5, 3 * len(texts)), len(texts))
    return [(i if i % 7 else i * 10**15, text) for i, text in zip(ids, texts)]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def create_corpus(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, schema).coalesce(3)
    )


def collect_sorted_tuples(df):
    """Collect a DataFrame as sorted tuples for order-independent comparison."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
