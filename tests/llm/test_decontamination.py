import random
import re

import pytest

from tapelake.llm.decontamination import (
    remove_contaminated_words,
    drop_contaminated,
    find_contamination,
)
from tests.builders import make_df, values
from tests.llm.corpora import ascii_lower, documents, prose, add_conflicting_columns


def benchmark(*rows):
    return make_df("item_id long, text string", rows)


def reference_contamination(text, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(window, len(item_words))
        item_ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if ngram_size and tuple(words[start : start + ngram_size]) in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 600])
def test_contamination_matches_brute_force_regardless_of_broadcast_limit(
    max_broadcast_bytes,
):
    rng = random.Random(0)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAb7éÉ😀") + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [
        (1, generate_text(12)),
        (1, generate_text(9)),
        (20, generate_text(12)),
        (3, "B, 7"),
        (None, "é é é"),
        (4, None),
        (5, "?!"),
    ]
    rows = [(i % 40, generate_text(rng.randrange(60))) for i in range(50)]
    rows += [(None, "b 7"), (60, None), (61, ""), (62, items[2][1]), (62, items[2][1])]
    actual = find_contamination(
        documents(*rows),
        benchmark(*items),
        window=4,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = actual.collect()
    assert len(actual) == len(rows)
    assert all(
        (row.n_words, row.hit_words, row.item_ids)
        == reference_contamination(row.text, items, 4)
        for row in actual
    )


def test_removes_contamination_at_end_of_long_document():
    clean_text = prose(0, 200_000)
    leaked_text = prose(1, 10, "south")
    assert values(
        remove_contaminated_words(
            documents(f"{clean_text} {leaked_text}"), benchmark((1, leaked_text))
        ),
        "text",
    ) == [f"{clean_text} "]


def test_removes_spans_or_documents_and_preserves_other_columns():
    docs_df = add_conflicting_columns(
        documents(
            "  Keep; SECRET-answer! this.", "Secret answer", "secret, no answer", None
        )
    )
    benchmark_df = benchmark((1, "secret answer"))
    cleaned_df = remove_contaminated_words(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert values(cleaned_df, "doc_id", "text") == [
        (0, "  Keep; this."),
        (1, ""),
        (2, "secret, no answer"),
        (3, None),
    ]
    assert values(filtered_df, "doc_id", "row") == [(2, "mine"), (3, "mine")]
    assert values(find_contamination(docs_df, benchmark_df), "n_words", "words")[
        -1
    ] == (4, "mine")


def test_empty_benchmark_finds_no_contamination():
    result_df = find_contamination(documents("a b"), benchmark())
    assert values(result_df, "n_words", "hit_words", "item_ids") == [(2, [], [])]
