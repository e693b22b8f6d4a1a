"""Build a prefix trie of conversations and compute the tokens saved by caching shared prefixes.

1. Hash each turn to a 128-bit id and concatenate the ids (big-endian) into a conversation key, so
   no text is shuffled.
2. Range-partition the keys and split them into runs of bounded size. This also evens out skew from
   a hot first turn or a hot conversation.
3. Insert each run into an adaptive radix tree. Its turn-aligned prefixes are the trie's nodes.
4. Merge boundary nodes. Only nodes on a run's first or last path can span runs. Each run uses the
   preceding key to determine which nodes are new, so their partial aggregates can simply be summed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from hashlib import sha256
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.functions.arrow_rows import iter_named_rows, to_record_batches
from clicktide.llm.lookups import broadcast_if_small
from clicktide.llm.radix_tree import RadixTree
from clicktide.session import shuffle_partitions
from clicktide.storage import materialize

ID_BYTES = 16
RUN_TURNS = 100_000

_TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = """run struct<shard int, number int>, node_id binary, parent_id binary, depth long,
    tokens long, is_new boolean, is_last boolean, conv_ids array<long>, conv_id long,
    parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix. Conversations with that prefix are its members.

    ``nodes`` contains ``node_id``, ``parent_id`` and ``depth``; the ``tokens`` of the last turn; the
    minimum member id of the node (``conv_id``) and of its parent (``parent_conv_id``); and the
    counts ``n_convs`` and ``n_children``. Two columns aggregate over the subtree, including the node
    itself: ``n_leaves``, and ``saved_tokens``, the sum of ``tokens * (n_convs - 1)``. The root has
    depth 0 and no turn.

    ``ends`` lists the ``conv_ids`` that terminate at each ``node_id``, in sorted, non-overlapping
    chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    run_turns: int = RUN_TURNS,
) -> PrefixTrie:
    """Build the trie from one row per turn. Turns are equal if both role and text match.

    ``conversations`` may supply additional ids; those without turns are assigned to the root.
    ``tokens`` is a turn's size and must depend only on its role and text. It defaults to the text
    length in code points. ``run_turns`` only limits memory use per task.

    A null role or text is treated as empty, and null tokens as 0. A null ``turn`` sorts first, ties
    are broken by turn id, and duplicate rows count as repeated turns. Rows with a null ``conv_id``
    form one conversation, which is counted but never listed by id. Texts of any length are only
    hashed, so a conversation takes 24 bytes per turn. Empty input yields no nodes, not even a root.
    """
    spark = turns.sparkSession
    role_col, text_col = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role_col), role_col, text_col), 256)
    turn_struct = F.struct(
        F.col(turn).alias("turn"),
        F.unhex(F.substring(digest, 1, 2 * ID_BYTES)).alias("id"),
        F.coalesce(F.length(text_col) if tokens is None else tokens, F.lit(0))
        .cast("long")
        .alias("n"),
    )
    conv_id_col = F.col(conv_id).cast("long").alias("conv_id")
    hashed_turns = turns.select(conv_id_col, turn_struct.alias("step"))
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id_col), allowMissingColumns=True
        )

    schema = StructType.fromDDL(_PARTIAL_NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _parts(iter_named_rows(batches), run_turns), arrow_schema
        )

    partial_nodes = materialize(
        _shard_by_key_range(_build_conversation_keys(hashed_turns))
        .repartitionById(shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", "is_member", "key", "conv_id")
        .mapInArrow(build_partition_nodes, schema)
    )
    ends = partial_nodes.where(F.size("conv_ids") > 0).select("node_id", "conv_ids")
    return PrefixTrie(_merge_partial_nodes(partial_nodes.drop("conv_ids")), ends)


def _build_conversation_keys(hashed_turns: DataFrame) -> DataFrame:
    hex_ids = F.transform("steps.id", F.hex)
    return (
        hashed_turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.unhex(F.array_join(hex_ids, "")), "steps.n")
        .toDF("conv_id", "key", "sizes")
    )


def _shard_by_key_range(conversation_keys: DataFrame) -> DataFrame:
    """Range-partition by key, adding a marker row per shard with the previous shard's last key."""
    partitioned = conversation_keys.repartitionByRange("key", "conv_id")
    members = materialize(partitioned.withColumn("shard", F.spark_partition_id()))
    # The unpartitioned window is safe because there is only one row per shard.
    previous_keys = (
        members.groupBy("shard")
        .agg(F.max("key").alias("key"))
        .withColumn("key", F.lag("key").over(Window.orderBy("shard")))
        .withColumn("is_member", F.lit(False))
    )
    return members.withColumn("is_member", F.lit(True)).unionByName(previous_keys, True)


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge nodes that span runs (at most one row per run) and update children's ``parent_conv_id``."""
    is_boundary = ~F.col("is_new") | F.col("is_last")
    node_window = Window.partitionBy("node_id")
    totals = {name: F.sum(name).over(node_window) for name in _TOTALS}
    boundary_nodes = materialize(
        partial_nodes.where(is_boundary).withColumns(
            {"conv_id": F.min("conv_id").over(node_window), **totals}
        )
    )
    parents = broadcast_if_small(
        boundary_nodes.selectExpr("run", "node_id AS parent_id", "conv_id AS smallest")
    )
    return (
        partial_nodes.where(~is_boundary)
        .unionByName(boundary_nodes.where("is_new"))
        .join(parents, ["run", "parent_id"], "left")
        .withColumn("parent_conv_id", F.coalesce("smallest", "parent_conv_id"))
        .select(
            "node_id",
            "parent_id",
            "depth",
            "tokens",
            "conv_id",
            "parent_conv_id",
            *_TOTALS,
        )
    )


@dataclass(slots=True)
class _PartialNode:
    """A node's partial aggregates for one run. ``is_last`` marks the path of the run's last key."""

    node_id: bytes
    parent_id: bytes | None
    depth: int
    tokens: int
    is_new: bool
    is_last: bool
    conv_ids: Sequence[int] = ()
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


_PARTIAL_NODE_FIELDS = [field.name for field in fields(_PartialNode)]


def _parts(rows: Iterable[tuple], run_turns: int) -> Iterator[tuple]:
    get_values = attrgetter(*_PARTIAL_NODE_FIELDS)
    for shard, shard_rows in groupby(rows, attrgetter("shard")):
        previous_key = next(shard_rows).key
        for run_index, first_row in enumerate(shard_rows):
            run, n_turns = [first_row], len(first_row.sizes) + 1
            while n_turns < run_turns and (row := next(shard_rows, None)):
                run.append(row)
                n_turns += len(row.sizes) + 1
            yield from (
                ((shard, run_index), *get_values(node))
                for node in _build_partial_nodes(run, previous_key)
            )
            previous_key = run[-1].key


def _build_partial_nodes(
    rows: Sequence[tuple], previous_key: bytes | None
) -> list[_PartialNode]:
    tree = RadixTree()
    sizes_by_key = {}
    last_key = rows[-1].key
    for row in rows:
        tree.setdefault(row.key, []).append(row.conv_id)
        sizes_by_key[row.key] = row.sizes

    nodes, parents, path = [], [], []
    for length, key, terminal_ids in tree.prefixes(ID_BYTES):
        depth = length // ID_BYTES
        turn_slice = slice(length - ID_BYTES, length)
        if depth:
            parent, turn_id = path[depth - 1], key[turn_slice]
            node = _PartialNode(
                sha256(parent.node_id + turn_id).digest()[:ID_BYTES],
                parent.node_id,
                depth,
                sizes_by_key[key][depth - 1],
                is_new=parent.is_new or previous_key[turn_slice] != turn_id,
                is_last=parent.is_last and last_key[turn_slice] == turn_id,
            )
            parents.append(parent)
        else:
            node = _PartialNode(
                bytes(ID_BYTES), None, 0, 0, is_new=previous_key is None, is_last=True
            )
        node.conv_ids = [
            conv_id for conv_id in terminal_ids or () if conv_id is not None
        ]
        node.conv_id, node.n_convs = min(node.conv_ids, default=None), len(
            terminal_ids or ()
        )
        path[depth:] = [node]
        nodes.append(node)

    for node, parent in zip(reversed(nodes), [*reversed(parents), None]):
        # An earlier run already counted the node where the previous key ends as a leaf.
        is_counted_as_leaf = node.is_new or node.depth * ID_BYTES == len(previous_key)
        node.n_leaves += node.is_new - (is_counted_as_leaf and node.n_children > 0)
        node.saved_tokens += (node.n_convs - node.is_new) * node.tokens
        if parent:
            _add_child(parent, node)
    for node, parent in zip(nodes[1:], parents):
        node.parent_conv_id = parent.conv_id
    return nodes


def _add_child(parent: _PartialNode, child: _PartialNode) -> None:
    if parent.conv_id is None or (
        child.conv_id is not None and child.conv_id < parent.conv_id
    ):
        parent.conv_id = child.conv_id
    parent.n_convs += child.n_convs
    parent.n_children += child.is_new
    parent.n_leaves += child.n_leaves
    parent.saved_tokens += child.saved_tokens
