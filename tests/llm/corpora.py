"""Helpers for building small synthetic test corpora."""

import random

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "kept",
    "dropped",
    "start",
    "key",
    "label",
    "threshold",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "a b c d",
    "a  b\nc\x0bd",
    "é😀 x\x00 É",
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "ta",
        "ré",
        "vo",
        "den",
        "bar",
        "ung",
        "pel",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 5])))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1, 1])] = generate_words(
            rng, rng.choice([0, 1, 1])
        )
    return words


def assign_random_ids(rng: random.Random, texts: list) -> dict[int, str | None]:
    """Key the texts by unique random IDs that are non-contiguous, unordered and may be negative."""
    return dict(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def create_edge_case_df(spark, texts: dict):
    """Create a documents DataFrame with a duplicate row, a null ID and conflicting column names."""
    rows = [*texts.items(), *list(texts.items())[:1], (None, "a row without an id")]
    extra_columns = (f"7 AS `{name}`" for name in CONFLICTING_COLUMNS)
    return create_df(spark, rows, DOCS_SCHEMA).selectExpr("*", *extra_columns)
