"""Prefix trie and radix tree tests. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.llm.prefix_trie import build_prefix_trie
from clicktide.llm.radix_tree import RadixTree
from clicktide.session import temporary_settings
from tests.llm import models
from tests.llm.support import with_conflicting_columns, disable_broadcast_joins
from tests.support import assert_rows, create_dataframe, collect_tuples

STATS_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        create_dataframe(spark, schema, rows).repartition(3)
    )


def turn_rows(conversations):
    return [
        (c, i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=7).map(bytes)),
    st.integers(1, 3),
)
def test_radix_tree_yields_each_aligned_prefix_once_in_sorted_order(keys, stride):
    tree = RadixTree()
    assert [tree.setdefault(key, i) for i, key in enumerate(keys)] == list(
        map(keys.index, keys)
    )
    aligned = {
        key[:length]
        for key in [b"", *keys]
        for length in range(0, len(key) + 1, stride)
    }
    expected = [(p, keys.index(p) if p in keys else None) for p in sorted(aligned)]
    assert [
        (key[:length], value) for length, key, value in tree.prefixes(stride)
    ] == expected


def test_node_grows_through_all_capacities_under_compressed_path():
    tree, capacities = RadixTree(), []
    keys = [
        b"shared path" + bytes([byte, 7])
        for byte in random.Random(1).sample(range(256), 256)
    ]
    for key in keys:
        for stored in (key, key[:-1]):
            tree.setdefault(stored, stored)
        capacities.append(tree.root.child(ord("s")).children.capacity)
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208
    assert tree.root.child(ord("s")).length == len(b"shared path")
    assert [value for _, _, value in tree.prefixes(13)] == [None, *sorted(keys)]


@pytest.mark.parametrize("run_turns", [1, 40, 100_000])
def test_nodes_match_reference_trie_regardless_of_partitioning(spark, run_turns):
    rng = random.Random(2)
    turns = [
        ("user", ""),
        ("user", "é😀"),
        ("assistant", "é😀"),
        ("a", "bc"),
        ("ab", "c"),
    ]
    conversations = {
        c: rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randrange(7))
        for c in range(-50, 400)
    }
    conversations |= {
        conv_id: turns[:2] for conv_id in rng.sample(range(-50, 900), 300)
    }
    conv_ids = create_dataframe(spark, "conv_id long", zip(conversations))
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with disable_broadcast_joins(spark), temporary_settings(spark, no_coalescing):
        trie = build_prefix_trie(
            table(spark, turn_rows(conversations)), conv_ids, run_turns=run_turns
        )
        assert_rows(
            trie.nodes.select(STATS_COLUMNS),
            [node[:-1] for node in models.prefix_trie(conversations)],
        )
    chunks = trie.nodes.join(trie.ends, "node_id")
    ending_ids = defaultdict(list)
    for conv_id, depth, chunk in sorted(
        collect_tuples(chunks.select("conv_id", "depth", "conv_ids"))
    ):
        assert len(chunk) <= min(run_turns, 150)
        ending_ids[conv_id, depth] += chunk
    assert ending_ids == {
        node[:2]: node[-1] for node in models.prefix_trie(conversations) if node[-1]
    }


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (None, 0, "", None),
    ]
    rows += [(2, 6, "user", long_text)] * 2
    rows += [
        (3, 0, "user", "p"),
        (3, 0, "user", "q"),
        (4, 9, "user", "q"),
        (4, 9, "user", "p"),
    ]
    root = (1, 0, None, 5, 2, 2, 2_000_002)
    shared = [
        (1, 1, 1, 3, 1, 1, 2_000_000),
        (1, 2, 1, 2, 1, 1, 2_000_000),
        (2, 3, 1, 1, 0, 1, 0),
    ]
    tied = [(3, 1, 1, 2, 1, 1, 2), (3, 2, 3, 2, 0, 1, 1)]
    assert_rows(
        build_prefix_trie(table(spark, rows)).nodes.select(STATS_COLUMNS),
        [root, *shared, *tied],
    )


def test_handles_long_conversations_with_custom_token_counts(spark):
    turns = table(
        spark, [(c, i, "user", "ok") for c in (1, 2) for i in range(10_000 * c)]
    )
    nodes = build_prefix_trie(turns, tokens=F.lit(3), run_turns=100).nodes
    assert nodes.count() == 20_001
    assert_rows(
        nodes.filter("depth = 0").select(STATS_COLUMNS), [(1, 0, None, 2, 1, 1, 30_000)]
    )


def test_empty_table_has_no_nodes(spark):
    trie = build_prefix_trie(table(spark, []))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()
