"""A trie of conversations by shared beginnings, found by hashing fixed-length blocks of turns.

Turns are hashed where they are read.  Conversations are first grouped by
whole blocks of four turns: the digest at the end of a block stands for
everything up to there.  Where one block alone follows a shared beginning, its
turns are a chain and need no more work.  Only where different blocks follow
the same beginning are their turns compared one by one, each distinct block
once, however many conversations hold it.

Sums over subtrees need no walk along the tree: every turn knows the digests of
its ancestors 1, 2, 4, 8, ... turns up, and each round doubles the depth that a
node has summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widecell.session import checkpoint_root

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
# Ids of one node that are joined to a text at once.
_IDS_AT_ONCE = 10_000


def _root() -> Column:
    """The digest of no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _turns(rows: DataFrame) -> DataFrame:
    """Per turn ``(conv, depth, node, up, words)``: the digest of all turns up to it, and those of its ancestors.

    ``up[k]`` is the ancestor ``2 ** k`` turns earlier, null where that would lie above the root.  The digest of a
    beginning is the XOR of its turns' hashes, each taken with its depth; 128 bits tell beginnings apart.
    """
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    hashed = rows.select(
        "conv", "turn", F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *text).alias("b"),
        F.regexp_count(text[1], F.lit(WORD)).cast("long").alias("words"),
    )
    longest = rows.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    told = Window.partitionBy("conv").orderBy("turn", "a", "b")
    so_far = Window.partitionBy("conv").orderBy("depth")
    digest = F.struct(*(F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in ("a", "b")))
    placed = hashed.withColumn("depth", F.row_number().over(told)).withColumn("node", digest)
    ancestors = [
        F.when(F.col("depth") == 1 << k, _root()).otherwise(F.lag("node", 1 << k).over(so_far))
        for k in range(max(1, longest.bit_length()))
    ]
    return placed.select("conv", "depth", "node", F.array(*ancestors).alias("up"), "words")


def _nodes(turns: DataFrame) -> DataFrame:
    """Every node once: ``(depth, node, up, words, n, conv)``, with its number of members and the smallest of them."""
    turn = F.struct("depth", "node", "up", "words")
    blocks = turns.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK_TURNS)).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    paths = (
        blocks.groupBy(F.element_at("turns", -1)["node"].alias("end"))
        .agg(F.any_value("turns").alias("turns"), F.count("*").alias("n"), F.min("conv").alias("conv"))
        .checkpoint()
    )
    before = F.get(F.get("turns", F.lit(0))["up"], F.lit(0))
    only = paths.groupBy(before).agg(F.count("*").alias("following"), F.min("end").alias("end")).where("following = 1")
    chains = paths.join(only, "end", "left_semi").select("n", "conv", F.inline("turns"))
    forks = paths.join(only, "end", "left_anti").select("n", "conv", F.inline("turns"))
    return chains.select("depth", "node", "up", "words", "n", "conv").unionByName(
        forks.groupBy("node").agg(
            *(F.any_value(c).alias(c) for c in ("depth", "up", "words")), F.sum("n").alias("n"), F.min("conv").alias("conv")
        )
    )


def _subtree_sums(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of all nodes with several members: ``(node, n_leaves, saved_tokens)``.

    A node with one member has one leaf below it and saves nothing, so it only counts at its parent.
    """
    deepest = nodes.where("n > 1").agg(F.max("depth")).first()[0] or 0
    values = ("saved_tokens", "n_leaves")
    sums = nodes.where("n > 1").join(children, "node", "left").select(
        "node", "up", (F.col("words") * (F.col("n") - 1)).alias("saved_tokens"),
        F.coalesce("lone_children", F.lit(1)).alias("n_leaves"),
    )
    for k in range(deepest.bit_length()):
        # Each node gives its sums so far to itself and to its ancestor 2 ** k turns up.
        above = F.struct(F.get("up", F.lit(k)).alias("node"), F.lit(None).cast(sums.schema["up"].dataType).alias("up"), *values)
        both = sums.select(F.inline(F.array(F.struct("node", "up", *values), above))).where("node IS NOT NULL")
        sums = both.groupBy("node").agg(F.max("up").alias("up"), *(F.sum(c).alias(c) for c in values))
    return sums.drop("up")


def _ends(last: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids ``conv`` that end there, ascending and joined by commas.

    Ids are joined in sorted pieces over all tasks; the digest of a node then reads its pieces one after another.
    """
    kind = last.schema["node"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv").to_pylist()
            pieces: list[tuple] = []
            for node, one in zip(nodes, ids):
                if pieces and pieces[-1][0] == node and len(pieces[-1][1]) < _IDS_AT_ONCE:
                    pieces[-1][1].append(str(one))
                else:
                    pieces.append((node, [str(one)], one))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p[0] for p in pieces], batch.column("node").type),
                    pa.array([p[2] for p in pieces], batch.column("conv").type),
                    pa.array([",".join(p[1]) for p in pieces]),
                ],
                names=["node", "conv", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for one, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if state is not None and one == node:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = one, hashlib.sha256(ids.encode())
            yield _digests(done, batch.column("node").type)
        if state is not None:
            yield _digests([(node, state.hexdigest())], batch.column("node").type)

    ordered = last.where("conv IS NOT NULL").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    pieces = ordered.mapInArrow(join, f"node {kind}, conv {last.schema['conv'].dataType.simpleString()}, ids string")
    grouped = pieces.repartition("node").sortWithinPartitions("node", "conv")
    return grouped.mapInArrow(digest, f"node {kind}, ends_sha256 string")


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    nodes, digests = ([d[i] for d in done] for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(digests, pa.string())], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """The nodes of the trie of conversations given as rows ``(conv_id, turn, role, text)``.

    A node is a distinct beginning of one turn or more, equal in roles and texts; the root, the empty beginning, is
    always there.  Its members are the conversations that start with it.  Returns the smallest member as
    ``conv_id``, ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree, itself included), ``saved_tokens`` (the words that storing each turn of the
    subtree once spares) and ``ends_sha256`` (a digest of the ids that end at the node).

    ``conversations`` names all ids, for conversations without turns; they belong to the root alone.  Turns are
    ordered by ``turn``, nulls first; repeated rows stay, equal numbers take a fixed order of their contents, and a
    null role or text is empty.  Rows without an id are one conversation, which is never the smallest nor in a digest
    of ids.  Other columns are ignored.  A table without conversations gives the root without members.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.select(F.col(id_column).alias("conv"), "turn", "role", "text")
    placed = _turns(rows).checkpoint()
    beginnings = placed.select("conv", "depth", "node")
    if conversations is not None:
        beginnings = beginnings.unionByName(
            conversations.select(F.col(id_column).alias("conv"), F.lit(0).alias("depth"), _root().alias("node"))
        )
    last = beginnings.groupBy("conv").agg(F.max_by("node", "depth").alias("node")).checkpoint()
    root = last.agg(F.count("*").alias("n"), F.min("conv").alias("conv")).select(
        "n", "conv", F.lit(0).alias("depth"), _root().alias("node"), F.lit(0).cast("long").alias("words")
    )
    nodes = _nodes(placed).unionByName(root, allowMissingColumns=True).checkpoint()

    parent = F.get("up", F.lit(0))
    children = nodes.where(parent.isNotNull()).groupBy(parent.alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n") == 1).alias("lone_children")
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    # Most children of one parent share a task at first; adaptive execution splits it once it is large.
    told = nodes.withColumn("parent", parent).join(parents, "parent", "left")
    for more in (children, _subtree_sums(nodes, children), _ends(last)):
        told = told.join(more, "node", "left")
    return told.select(
        F.col("conv").alias(id_column),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv").alias(f"parent_{id_column}"),
        F.col("n").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
