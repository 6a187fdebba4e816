"""Builders for small test corpora. All text here is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "north": "ka ko ki rut sku vin tor ek",
    "south": "la lú mé na ri ño sa bel",
    "east": "ши жа ро ву ны ле ко",
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "size",
    "start",
    "words",
    "hash",
    "key",
    "shard",
    "doc",
    "score",
    "kept",
    "fit",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "n_words",
    "hit_words",
    "component_id",
    "rejected",
    "n_dropped",
    "spans",
    "host",
    "offset",
    "payload",
]


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    """Generate random text in which each word has one to three of the language's syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index, position in enumerate(rng.sample(range(len(words)), num_edits)):
        words[position] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def documents(*rows: str | tuple | None) -> DataFrame:
    """Build a three-partition DataFrame from texts (assigned ids from 0) or ``(doc_id, text[, lang])`` tuples."""
    normalized_rows = (
        (*row, None)[:3] if isinstance(row, tuple) else (index, row, None)
        for index, row in enumerate(rows)
    )
    return make_df(
        "doc_id long, text string, lang string", normalized_rows
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
