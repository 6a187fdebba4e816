"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Candidates are generated by prefix filtering on token combinations, based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa,
"Local Similarity Search for Unstructured Text" (2016). A rare token is a signature by itself. Frequent tokens form
signatures only in pairs or triples, which are far more selective, and the prefix is extended to compensate.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tapelake.llm.components import connected_components
from tapelake.llm.frames import settle, join_results
from tapelake.llm.shingles import Sharding, shingle_sets

_MEMBERS_PER_TASK = 256
_SIGNATURES_PER_BATCH = 100_000


@dataclass(frozen=True)
class PrefixScheme:
    """The prefix-filter signature scheme for a similarity threshold of ``percent``.

    Tokens with a document frequency up to ``class_limits[0]`` are indexed individually, those up to the next limit in
    pairs, and so on.
    """

    percent: int
    class_limits: Sequence[int]

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> dict[int, int]:
        """Map each signature of a set, given its ``size`` and shared tokens, to an upper bound on the overlap.

        Two similar sets share a signature whose bound, in both sets, is at least their required overlap. Set sizes are
        banded by bit length, and two sets are matched in the band of the smaller one.
        """
        min_overlap = -(-self.percent * size // 100)
        overlap_bounds: dict[int, int] = {}
        for band in range(min_overlap.bit_length(), size.bit_length() + 1):
            num_groups = self._groups(band)
            max_overlap = len(tokens)
            seen_by_group = defaultdict(list)
            for token, frequency in zip(tokens, frequencies, strict=True):
                if max_overlap < min_overlap:
                    break
                num_other_tokens = (
                    bisect_left(self.class_limits, frequency) if num_groups else 0
                )
                group = (
                    seen_by_group[num_other_tokens, token % num_groups]
                    if num_other_tokens
                    else []
                )
                for other_tokens in combinations(group, num_other_tokens):
                    signature = token + sum(other_tokens)
                    overlap_bounds[signature] = max(
                        max_overlap, overlap_bounds.get(signature, 0)
                    )
                # A set sharing none of a group's combinations contains at most ``num_other_tokens`` of its tokens.
                max_overlap -= len(group) >= num_other_tokens
                group.append(token)
        return overlap_bounds

    def _groups(self, band: int) -> int:
        """Return the number of token groups per frequency class.

        Tokens combine only within a group, which limits the number of combinations. The first tokens of each group
        don't tighten the overlap bound, so their total count must stay below the band's minimum overlap.
        """
        min_size = 1 << band - 1
        min_overlap = -(-self.percent * min_size // 100)
        slack_per_group = max(1, sum(range(len(self.class_limits) + 1)))
        return min(
            max(1, (min_size - min_overlap) // 2), (min_overlap - 1) // slack_per_group
        )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    percent: int = 80,
    class_limits: Sequence[int] = (32, 4096),
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the document's connected component.

    Shingles are the distinct runs of ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent. There are no false negatives, but documents already known to be connected aren't compared, so a large
    cluster of near-duplicates costs about one comparison per member.

    Texts are not truncated. Null texts and texts without words have no shingles and match nothing. Rows with the same
    id form one document with the union of their shingles. Rows with a null id get 0 shingles and a null component.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity must be a percentage above 0, got {percent}")
    sets = shingle_sets(docs, words, percent, sharding)
    duplicates = _find_duplicate_sets(sets)
    distinct_sets = sets.filter(F.size("tokens") > 0).join(duplicates, "doc_id", "anti")
    components = _cluster_similar_sets(
        settle(distinct_sets), PrefixScheme(percent, class_limits)
    )

    nodes = (
        sets.select("doc_id", "size")
        .join(duplicates, "doc_id", "left")
        .withColumn("node", coalesce("twin", "doc_id"))
    )
    clusters = nodes.join(components, "node", "left").select(
        "doc_id", "size", coalesce("root", "node").alias("root")
    )

    def build_result(match: Column) -> Column:
        size = coalesce(match["size"], lit(0))
        root = coalesce(match["root"], col("doc_id"))
        return struct(size.alias("n_shingles"), root.alias("component_id"))

    return join_results(docs, col("doc_id"), settle(clusters), build_result)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_near_duplicates`` cluster and rows with a null id, unchanged."""
    clusters = cluster_near_duplicates(docs.select("doc_id", "text"), **options)
    duplicate_ids = settle(clusters.filter("doc_id != component_id").select("doc_id"))
    return docs.join(duplicate_ids, "doc_id", "anti").select(docs["*"])


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose shingle set duplicates that of a lower id, with the lowest such id as ``twin``."""
    digest = struct(
        xxhash64("tokens").alias("first"), xxhash64("size", "tokens").alias("second")
    )
    digests = settle(
        sets.filter(F.size("tokens") == col("size")).select(
            "doc_id", digest.alias("digest")
        )
    )
    canonical_ids = settle(digests.groupBy("digest").agg(F.min("doc_id").alias("twin")))
    return settle(
        digests.join(canonical_ids, "digest")
        .filter("doc_id != twin")
        .select("doc_id", "twin")
    )


def _cluster_similar_sets(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the component ``root`` of every linked ``node``.

    Each member of a signature bucket is first compared with the bucket's pivot, its most representative member. Only
    pairs from different components remain, and at least one side of each must be outside the pivot's component.
    """
    members = settle(_generate_signatures(sets, scheme))
    pivot_rank = struct(
        (col("a.room") / col("a.size")).alias("share"), col("a").alias("hub")
    )
    buckets = members.groupBy("signature").agg(
        F.max(pivot_rank)["hub"].alias("b"), count("*").alias("members")
    )
    members = settle(members.join(settle(buckets.filter("members > 1")), "signature"))
    pivot_pairs = members.filter(
        (col("a.id") != col("b.id")) & _may_meet_threshold(scheme.percent)
    )
    components = connected_components(_verified(pivot_pairs, sets, scheme.percent))

    edges = _verified(
        _generate_candidate_pairs(members, components, scheme.percent),
        sets,
        scheme.percent,
    )
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _generate_signatures(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return a row per set and ``signature``, with ``id``, ``size`` and overlap bound ``room`` in the struct ``a``."""
    columns = ["signature", "room", "id", "size"]

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns
        )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for doc_id, size, *list_fields in zip(*batch.columns, strict=True):
                id_and_size = doc_id.as_py(), size.as_py()
                overlap_bounds = scheme.signatures(
                    id_and_size[1],
                    *(field.values.to_numpy().tolist() for field in list_fields),
                )
                rows += [entry + id_and_size for entry in overlap_bounds.items()]
                if len(rows) >= _SIGNATURES_PER_BATCH:
                    yield to_record_batch(rows)
                    rows = []
        yield to_record_batch(rows)

    signatures = sets.mapInArrow(
        compute_signatures, ", ".join(f"{name} long" for name in columns)
    )
    return signatures.select("signature", struct("id", "size", "room").alias("a"))


def _generate_candidate_pairs(
    members: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return each bucket's non-pivot pairs ``a``, ``b`` that may meet the threshold and aren't yet connected.

    Large buckets are salted, and each member outside the pivot's component is replicated across all salt values.
    """
    for side in "ab":
        side_components = components.select(
            col("node").alias(f"{side}_node"), col("root").alias(f"{side}_root")
        )
        members = members.join(
            side_components, col(f"{side}.id") == col(f"{side}_node"), "left"
        )
        members = members.withColumn(
            f"{side}_root", coalesce(f"{side}_root", f"{side}.id")
        )
    num_salts = ceil(col("members") / _MEMBERS_PER_TASK).alias("parts")
    outside_pivot = (col("a_root") != col("b_root")).alias("outside")
    members = settle(
        members.filter("members > 2 AND a.id != b.id").select(
            "signature", "a", "a_root", outside_pivot, num_salts
        )
    )

    all_salts = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    replicated = members.filter("outside").select("signature", all_salts, "a", "a_root")
    salt = pmod(xxhash64("a.id"), col("parts")).alias("part")
    salted = members.select(
        "signature", salt, col("a").alias("b"), col("a_root").alias("b_root"), "outside"
    )
    is_canonical_pair = ~col("outside") | (col("a_root") < col("b_root"))
    return replicated.join(salted, ["signature", "part"]).filter(
        is_canonical_pair & _may_meet_threshold(percent)
    )


def _may_meet_threshold(percent: int) -> Column:
    return _meets_threshold(
        least("a.room", "b.room"), col("a.size") + col("b.size"), percent
    )


def _meets_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * size_sum


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ids ``a`` and ``b`` of the candidate pairs whose exact Jaccard similarity meets the threshold."""
    size_sum = (col("a.size") + col("b.size")).alias("both_sizes")
    pairs = candidates.select(
        col("a.id").alias("a"), col("b.id").alias("b"), size_sum
    ).distinct()
    for side in "ab":
        pairs = pairs.join(
            sets.select(
                col("doc_id").alias(side), col("tokens").alias(f"{side}_tokens")
            ),
            side,
        )
    overlap = F.size(array_intersect("a_tokens", "b_tokens")).cast("long")
    return settle(
        pairs.filter(_meets_threshold(overlap, col("both_sizes"), percent)).select(
            "a", "b"
        )
    )
