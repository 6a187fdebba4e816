"""Build a trie of conversations to find shared prefixes and measure the savings from deduplicating them.

A node is a prefix of turns, and its members are the conversations that start with it. An *upper* node has too many
members for one shard. Each conversation is sharded by its first non-upper node, so every non-upper node lies entirely
in one shard, which computes its totals with a double-array trie. For upper nodes, shards compute partial aggregates.
Only the shard with the node's smallest member counts the node itself, so the partial aggregates can simply be summed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tapelake.folders import staging_scope
from tapelake.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from tapelake.llm.conversations import (
    DIGEST_BYTES,
    TURNS_PER_PART,
    conversation,
    split_into_parts,
    short_digest,
    turn_digest,
)
from tapelake.llm.double_array import DoubleArray, dense_ids
from tapelake.llm.frames import num_partitions_for, settle
from tapelake.session import shuffle_partitions

_SUBTREE_COLUMNS = ["n_children", "n_leaves", "saved_chars"]
_TOTAL_COLUMNS = ["n_convs", *_SUBTREE_COLUMNS]
_NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id"]
_PARTIAL_NODE_SCHEMA = (
    "".join(f"{name} long, " for name in _NODE_COLUMNS + _TOTAL_COLUMNS)
    + "is_upper boolean, is_top boolean, ended array<long>"
)
_PATH_KEY = ["conversation", "start"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with nodes keyed by smallest member (``conv_id``) and ``depth``. The root has depth 0 and no parent.

    ``nodes`` holds each node's ``parent_conv_id``, member count ``n_convs`` and ``n_children``, plus two totals over
    its subtree: the leaf count ``n_leaves``, and ``saved_chars``, the code points saved by storing each node's last
    turn only once. ``endings`` maps each ``member`` to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


@staging_scope()
def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    max_members: int = 64,
    turns_per_shard: int = 200_000,
    turns_per_part: int = TURNS_PER_PART,
) -> PrefixTrie:
    """Build the trie of all conversations. Two turns are equal if their role and full text match.

    A ``conv_id`` in ``conversations`` with no turns belongs only to the root. See the ``conversations`` module for how
    nulls, ties, duplicate rows and extra columns are handled; a null id sorts first. Empty input gives no nodes. Nodes
    with more than ``max_members`` members are upper nodes. None of the size parameters affects the result.

    Long conversations are split into paths of ``turns_per_part`` turns, each rooted at a placeholder for the node that
    precedes it.
    """
    paths = settle(
        _assign_shards(
            _paths(turns, conversations, turns_per_part), max_members, turns_per_shard
        )
    )
    paths = paths.withColumns(dict.fromkeys(_SUBTREE_COLUMNS, lit(0).cast("long")))
    if not (continuation_paths := paths.filter("start > 0")).isEmpty():
        paths = _propagate_subtree_totals(
            paths, _compute_partial_nodes(continuation_paths), turns_per_part
        )
    partial_nodes = settle(_compute_partial_nodes(paths), result=True)

    endings = partial_nodes.select("conv_id", "depth", explode("ended").alias("member"))
    partial_nodes = partial_nodes.filter("depth = 0 OR NOT is_top")
    upper_nodes = (
        partial_nodes.filter("is_upper")
        .groupBy(_NODE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    return PrefixTrie(
        partial_nodes.filter("NOT is_upper")
        .select(upper_nodes.columns)
        .union(upper_nodes),
        endings,
    )


def _paths(
    turns: DataFrame, conversations: DataFrame | None, turns_per_part: int
) -> DataFrame:
    """Return one row per conversation part, with its top node's depth (``start``) and continuation flag (``goes_on``).

    A full part always has a continuation, even an empty one, so that a placeholder has the same members as its node.
    ``path`` concatenates the digests of the top node and of each turn, and ``chars`` holds their text lengths.
    """
    digests = unhex(
        array_join(transform("turns", lambda turn: F.hex(turn_digest(turn))), "")
    )
    is_full = size("turns") == turns_per_part
    empty_turns = F.slice("turns", 1, 0)
    padded_parts = array_compact(
        array("turns", when(is_full & (col("part") + 1 == col("n_parts")), empty_turns))
    )
    parts = split_into_parts(turns, turns_per_part).select(
        "conv_id", "part", posexplode(padded_parts).alias("extra", "turns")
    )
    parts = parts.select(
        conversation(),
        ((col("part") + col("extra")) * turns_per_part).alias("start"),
        is_full.alias("goes_on"),
        digests.alias("path"),
        array_prepend(transform("turns", lambda turn: length(turn["text"])), 0).alias(
            "chars"
        ),
    )
    if conversations is not None:
        conv_ids, ids_with_turns = (
            df.select(col("conv_id").cast("long")).distinct()
            for df in (conversations, turns)
        )
        parts = parts.union(
            conv_ids.subtract(ids_with_turns).select(
                conversation(), *map(lit, (0, False, b"", [0]))
            )
        )

    prefix_window = (
        Window.partitionBy("conversation")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hashes = (
        bit_xor(xxhash64(lit(seed), "start", "path")).over(prefix_window)
        for seed in range(DIGEST_BYTES // 8)
    )
    return settle(
        parts.withColumn(
            "path",
            concat(short_digest(concat_ws(":", "start", *prefix_hashes)), "path"),
        )
    )


def _assign_shards(
    paths: DataFrame, max_members: int, turns_per_shard: int
) -> DataFrame:
    """Add each path's ``shard`` and, as ``upper``, the cross-shard aggregates of its upper nodes, ordered by depth."""
    step, num_steps = col("step"), size("chars")
    node_key = short_digest(substring("path", 1, (step + 1) * DIGEST_BYTES)).alias(
        "node"
    )
    visits = paths.withColumn("step", explode(sequence(lit(0), num_steps - 1)))
    visits = visits.select(
        *_PATH_KEY,
        "step",
        node_key,
        (col("goes_on") | (step + 1 < num_steps)).alias("has_child"),
    )
    node_aggs = F.min("conversation")["conv_id"].alias("smallest"), bool_or(
        "has_child"
    ).alias("has_child")
    upper_nodes = (
        visits.groupBy("node")
        .agg(count("*").alias("members"), *node_aggs)
        .filter(col("members") > max_members)
    )

    upper_by_path = (
        visits.drop("has_child").join(settle(upper_nodes), "node").groupBy(_PATH_KEY)
    )
    upper_by_path = upper_by_path.agg(
        sort_array(collect_list(struct("step", "smallest", "has_child"))).alias("upper")
    )
    paths = paths.join(upper_by_path, _PATH_KEY, "left").withColumn(
        "upper", coalesce("upper", array())
    )

    num_shards = num_partitions_for(
        visits.count(), turns_per_shard
    ) + shuffle_partitions(paths.sparkSession)
    shard_key = when(step < num_steps, xxhash64(node_key)).otherwise(
        xxhash64(*_PATH_KEY)
    )
    return (
        paths.withColumn("step", size("upper"))
        .withColumn("shard", pmod(shard_key, lit(num_shards)))
        .drop("step")
    )


def _propagate_subtree_totals(
    paths: DataFrame, continuation_nodes: DataFrame, turns_per_part: int
) -> DataFrame:
    """Propagate each placeholder's subtree totals up to the preceding paths of its smallest member."""
    parent_start = (col("depth") - turns_per_part).alias("start")
    subtree_totals = (
        continuation_nodes.filter("is_top")
        .groupBy(conversation(), parent_start)
        .agg(*(F.sum(name).alias(name) for name in _SUBTREE_COLUMNS))
    )
    suffix_window = Window.partitionBy("conversation").orderBy(desc("start"))
    parent_paths = (
        paths.filter("goes_on")
        .drop(*_SUBTREE_COLUMNS)
        .join(subtree_totals, _PATH_KEY, "left")
        .fillna(0, _SUBTREE_COLUMNS)
    )
    parent_paths = parent_paths.withColumns(
        {name: F.sum(name).over(suffix_window) for name in ("n_leaves", "saved_chars")}
    )
    return paths.filter("NOT goes_on").unionByName(parent_paths)


def _compute_partial_nodes(paths: DataFrame) -> DataFrame:
    flat_paths = paths.select(
        "conversation.conv_id", *paths.drop("conversation").columns
    )
    return flat_paths.groupBy("shard").applyInArrow(
        _build_shard_nodes, _PARTIAL_NODE_SCHEMA
    )


def _build_shard_nodes(paths: pa.Table) -> pa.Table:
    """Compute one shard's partial aggregates for each node on its paths."""
    conv_ids = paths["conv_id"]
    paths = paths.take(
        np.lexsort([conv_ids.fill_null(0).to_numpy(), conv_ids.is_valid().to_numpy()])
    )
    conv_ids, upper_nodes, char_counts = (
        paths[name].combine_chunks() for name in ("conv_id", "upper", "chars")
    )
    lengths = char_counts.value_lengths().to_numpy()
    has_continuation = paths["goes_on"].to_numpy()
    bounds = lengths_to_bounds(lengths)
    turn_ids = dense_ids(
        np.frombuffer(b"".join(paths["path"].to_pylist()), f"V{DIGEST_BYTES}")
    )

    trie = DoubleArray.pack(turn_ids, bounds)
    slots, first_visits, visited_nodes, member_counts = np.unique_all(
        trie.walk(turn_ids, bounds)
    )
    first_paths = parent_indices(bounds)[first_visits]
    depths = concat_ranges(0, lengths)[first_visits]
    slot_to_node = np.zeros(len(trie.check), np.int64)
    slot_to_node[slots] = np.arange(len(slots))
    parents = slot_to_node[trie.check[slots]]
    is_top = depths == 0
    end_nodes = visited_nodes[bounds[1:] - 1]

    upper_bounds = lengths_to_bounds(upper_nodes.value_lengths().to_numpy())
    is_upper = depths < np.diff(upper_bounds)[first_paths]
    global_stats = (
        upper_nodes.flatten()
        .take(pa.array(upper_bounds[first_paths] + depths, mask=~is_upper))
        .to_pylist()
    )
    local_min_ids = conv_ids.take(first_paths).to_pylist()
    min_ids = [
        stats["smallest"] if stats else local_id
        for stats, local_id in zip(global_stats, local_min_ids, strict=True)
    ]
    is_owner = np.array(
        [
            min_id == local_id
            for min_id, local_id in zip(min_ids, local_min_ids, strict=True)
        ]
    )
    has_child = np.array([bool(stats and stats["has_child"]) for stats in global_stats])
    has_child[parents[~is_top]] = has_child[end_nodes[has_continuation]] = True

    totals = {
        "n_children": np.bincount(parents[is_owner & ~is_top], minlength=len(slots)),
        "n_leaves": (is_owner & ~has_child).astype(np.int64),
        "saved_chars": (member_counts - is_owner)
        * char_counts.flatten().to_numpy()[first_visits],
    }
    for name, total in totals.items():
        np.add.at(total, end_nodes, paths[name].to_numpy())
    _sum_over_subtrees(parents, depths, totals["n_leaves"], totals["saved_chars"])

    min_ids = pa.array(min_ids, pa.int64())
    node_arrays = (
        min_ids,
        paths["start"].to_numpy()[first_paths] + depths,
        min_ids.take(pa.array(parents, mask=is_top)),
    )
    end_nodes = end_nodes[~has_continuation]
    conv_ids = conv_ids.filter(~has_continuation)
    ended_ids = pa.ListArray.from_arrays(
        lengths_to_bounds(np.bincount(end_nodes, minlength=len(slots))),
        conv_ids.take(np.argsort(end_nodes)),
    )
    metadata = {"is_upper": is_upper, "is_top": is_top, "ended": ended_ids}
    return pa.table(
        {
            **dict(zip(_NODE_COLUMNS, node_arrays, strict=True)),
            "n_convs": member_counts,
            **totals,
            **metadata,
        }
    )


def _sum_over_subtrees(
    parents: np.ndarray, depths: np.ndarray, *totals: np.ndarray
) -> None:
    deepest_first = np.argsort(-depths)
    for start, end in pairwise(run_bounds(depths[deepest_first])[:-1]):
        level_nodes = deepest_first[start:end]
        for total in totals:
            np.add.at(total, parents[level_nodes], total[level_nodes])
