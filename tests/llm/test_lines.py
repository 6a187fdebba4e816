import random
from collections import defaultdict

import numpy as np
import pytest

from tapelake.llm.cuckoo import CuckooFilter
from tapelake.llm.lines import LineIndex, LineRule, drop_common_lines
from tests.builders import values
from tests.llm.corpora import ascii_lower, documents, prose, add_conflicting_columns

LINE = "A line that is long enough to count"


def corpus():
    rng = random.Random(0)
    lines = [
        *(prose(seed, 6) for seed in range(120)),
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        LINE,
        f" {LINE.upper()}\r",
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(70)
    ]


def reference_line_dedup(rows, indexed_rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_index_matches_reference(index, indexed_rows, **options):
    result_df = index.deduplicate(documents(*corpus()), **options)
    assert values(result_df, "doc_id", "text", "n_lines", "n_dropped") == list(
        reference_line_dedup(corpus(), indexed_rows)
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = corpus()
    initial_index = LineIndex.empty(spark, LineRule(buckets=4)).insert(
        documents(*rows[:25])
    )
    full_index = initial_index.insert(documents(*rows[20:]))
    assert full_index.shards > initial_index.shards
    assert_index_matches_reference(full_index, rows)
    assert_index_matches_reference(full_index, rows, max_broadcast_bytes=0)

    full_index.save(str(tmp_path))
    reverted_index = LineIndex.load(spark, str(tmp_path)).delete(
        documents(*rows[25:], (None, ""), (999, ""))
    )
    assert_index_matches_reference(reverted_index, rows[:25])
    assert (values(reverted_index.counts), reverted_index.common_keys) == (
        values(initial_index.counts),
        initial_index.common_keys,
    )
    assert_index_matches_reference(
        reverted_index.insert(documents(*rows[60:])), rows[:25] + rows[60:]
    )


def test_query_plans_stay_bounded_after_repeated_inserts(spark):
    rows, index = corpus(), LineIndex.empty(spark)
    for start in range(0, 60, 10):
        index = index.insert(documents(*rows[start : start + 20]))
        for df in (index.references, index.counts):
            assert df._jdf.queryExecution().analyzed().collectLeaves().size() < 10
    assert_index_matches_reference(index.delete(documents(*rows[:30])), rows[30:])


def test_drop_common_lines_handles_edge_case_rows():
    long_text = "\n".join([LINE, "x"] * 100_000)
    other_line = LINE[::-1]
    rows = [
        (None, LINE),
        (1, None),
        (2, ""),
        (3, LINE),
        (3, LINE),
        (3, other_line),
        (4, long_text),
        (5, f"{LINE}\n{LINE}"),
    ]
    result_df = drop_common_lines(
        add_conflicting_columns(
            documents(*rows, (6, other_line), (6, other_line), (None, other_line))
        )
    )
    assert values(result_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (None, other_line, 1, 0),
        (1, None, 1, 0),
        (2, "", 1, 0),
        *[(3, "", 1, 1)] * 2,
        (3, other_line, 1, 0),
        (4, "\n".join("x" * 100_000), 200_000, 100_000),
        (5, f"{LINE}\n{LINE}", 2, 0),
        *[(6, other_line, 1, 0)] * 2,
    ]
    assert set(values(result_df, "row")) == {"mine"}


@pytest.mark.parametrize("count", [900, 1100])
def test_cuckoo_filter_has_no_false_negatives_even_over_capacity(count):
    inserted_keys, absent_keys = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000), [count]
    )
    cuckoo = CuckooFilter(256)
    cuckoo.add(inserted_keys)
    cuckoo = CuckooFilter(256, cuckoo.state())
    assert cuckoo.contains(inserted_keys).all()
    assert cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.remove(inserted_keys[:500])
    assert cuckoo.contains(inserted_keys[500:]).all()
    cuckoo.remove(inserted_keys[500:])
    assert cuckoo.state() == CuckooFilter(256).state()
