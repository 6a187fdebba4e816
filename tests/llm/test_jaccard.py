import random
from itertools import combinations

import pytest

from tapelake.llm import jaccard
from tapelake.llm.components import connected_components
from tapelake.llm.jaccard import (
    PrefixScheme,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tapelake.llm.shingles import Sharding
from tests.builders import make_df, values
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
    words_of,
)


def find_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def reference_jaccard_groups(texts, width, percent):
    sets = [words_of(ascii_lower(text)) for text in texts]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in sets
    ]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            find_connected_components(len(sets), edges),
            strict=True,
        )
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 70)])
def test_clusters_match_brute_force(width, percent):
    rng = random.Random(0)
    texts = [None, "", " \n", "One", "one\t", "one two", "É", "é"]
    for seed in range(12):
        variants = [prose(seed, rng.choice([9, 35, 66, 130]))]
        for step in range(14):
            variant = replace_random_words(rng.choice(variants), step, rng.randrange(4))
            variants.append(
                variant.split(" ", rng.randrange(3))[-1]
                + " "
                + prose(99, rng.randrange(2, 5))
            )
        texts += [*variants, variants[3]]
    rng.shuffle(texts)
    options = {
        "class_limits": (3, 8),
        "sharding": Sharding(postings=2000, probe_one_in=2),
    }
    clusters_df = cluster_near_duplicates(
        documents(*texts), words=width, percent=percent, **options
    )
    assert values(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == reference_jaccard_groups(texts, width, percent)


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(percent):
    rng = random.Random(percent)
    scheme = PrefixScheme(percent, (3, 6))
    for _ in range(1500):
        union_size = rng.randint(1, 150)
        overlap = -(-percent * union_size // 100)
        tokens = sorted(
            (rng.choice([2, 5, 5, 9, 9, 9]), rng.getrandbits(56))
            for _ in range(union_size)
        )
        unshared_indices = rng.sample(
            range(rng.randint(union_size - overlap, union_size)), union_size - overlap
        )
        split_at = rng.randint(0, len(unshared_indices))
        sets = [
            [token for i, token in enumerate(tokens) if i not in excluded]
            for excluded in (unshared_indices[:split_at], unshared_indices[split_at:])
        ]
        a, b = (
            scheme.signatures(
                len(token_set),
                [token for _, token in token_set],
                [count for count, _ in token_set],
            )
            for token_set in sets
        )
        assert any(
            min(a[signature], b[signature]) >= overlap
            for signature in a.keys() & b.keys()
        )


def test_comparison_count_is_linear_in_cluster_size(monkeypatch):
    comparison_counts = []
    original_verified = jaccard._verified

    def count_comparisons(candidates_df, *args):
        comparison_counts.append(
            candidates_df.select("a.id", "b.id").distinct().count()
        )
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_comparisons)
    clusters_df = cluster_near_duplicates(
        documents(
            *(replace_random_words(prose(0, 200), seed, 1) for seed in range(600))
        )
    )
    assert set(values(clusters_df, "component_id")) == {0}
    assert sum(comparison_counts) < 5 * 600


def test_drop_near_duplicates_handles_edge_cases():
    long_text = prose(0, 100_000)
    rows = [
        (5, long_text),
        (4, replace_random_words(long_text, 0, 500)),
        (3, long_text[: len(long_text) // 2]),
        (None, long_text),
    ]
    rows += [(8, "a b"), (8, "a b"), (9, "A b"), (9, "A b"), (-1, None), (-2, None)]
    docs_df = add_conflicting_columns(documents(*rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, -2, -1, 3, 4, 8, 8]


def test_connected_components_merge_across_tasks():
    rng = random.Random(0)
    edges = [tuple(rng.sample(range(120), 2)) for _ in range(90)]
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(120, edges))
        if node != root
    ]
    assert (
        values(
            connected_components(make_df("a long, b long", edges), edges_per_task=20)
        )
        == expected
    )
