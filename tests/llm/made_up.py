"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.operators.frames import create_local_df

# Column names in a caller's table that could collide with the operators' internal columns.
CLASHING_COLUMN_NAMES = (
    "row words line lines score spans size epoch position shard block group place copy document columns window "
    "n_shingles component_id n_tokens family width rank _salt kept_0 dotted.name"
).split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), min(n_edits, len(words))):
        words[pos] = rng.choice(
            ["", f"e{rng.randrange(50)}", f"{words[pos]} e{rng.randrange(10**6)}"]
        )
    return " ".join(words)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, a duplicate row, an id with two texts, and null ids."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 30)
    long_text = "\n".join(generate_text(rng, 12) for _ in range(8000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, long_text),
        (5, long_text + " more"),
        *[(6, shared_text)] * 2,
        (7, shared_text.upper()),
        (7, "another text under the same id"),
        (None, shared_text),
        (None, None),
        (-8, "x" * 30_000),
        (2**62, "Émile\x00 ÉMILE naïve 漢字 🙂🙂   İK"),
    ]


def documents(spark, rows, schema="doc_id bigint, text string") -> DataFrame:
    """Create a DataFrame from the rows, adding a column for each of ``CLASHING_COLUMN_NAMES``."""
    return create_local_df(spark, rows, schema).select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMN_NAMES)
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison that preserves duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
