"""A hash tree over a dataset: one root for all rows, and for each row what its change does to it.

Every row is a leaf.  Within a group of rows, every ``FANOUT`` consecutive nodes are hashed
into their parent until one node is left, the group's subroot; subroots become the root in
the same way.  A parent keeps a copy of its running SHA-256 state from before each child.
The root for a changed row follows from these copies: the state before the row's slot takes
up the new digest and the siblings to its right, and so on upwards.  Siblings to the left
are never hashed again.

Tasks hold blocks of neighbouring nodes, with a few levels above them; the tops of the blocks
are the nodes of the next stage, so no task or driver ever holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.files import shared_folder, stored

FANOUT = 8
#: Levels of parents above the nodes of a block.
BLOCK_LEVELS = 4

NODES = "tree string, pos long, size long, digest string"
#: The siblings of a node at each level up to the root, left and right of its own line.
PATHS = "tree string, pos long, subroot string, path array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


# ---- blocks ---------------------------------------------------------------------


def parent(children: list[bytes]) -> tuple[list, bytes]:
    """The hash states before each child, and the digest of all children."""
    state, before = sha256(), []
    for child in children:
        before.append(state.copy())
        state.update(child)
    return before, state.hexdigest().encode()


def block_levels(nodes: list[bytes], size: int, height: int) -> tuple[list[tuple[list[list[bytes]], list[list]]], bytes]:
    """Runs of siblings and their parents' states, level by level, and the block's top node.

    A tree of ``size`` nodes that fits into one block ends where one node is left; other
    blocks have the same number of levels, however few nodes the last one has.
    """
    levels = []
    while len(nodes) > 1 or (size > FANOUT**height and len(levels) < height):
        runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
        parents = [parent(run) for run in runs]
        levels.append((runs, [before for before, _ in parents]))
        nodes = [digest for _, digest in parents]
    return levels, nodes[0]


def folded(state, digest: bytes, right: bytes) -> bytes:
    """The parent's digest, resumed from its ``state`` before the child that is now ``digest``."""
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def _block(height: int, rows: pa.Table) -> tuple[pa.Table, list, bytes]:
    rows = rows.sort_by("pos")
    digests = [x.encode() for x in rows.column("digest").to_pylist()]
    return rows, *block_levels(digests, rows.column("size")[0].as_py(), height)


def top_node(height: int, key: tuple, rows: pa.Table) -> pa.Table:
    """A block's top node, as a node of the next stage."""
    tree, block = (x.as_py() for x in key)
    size = -(-rows.column("size")[0].as_py() // FANOUT**height)
    return pa.table({"tree": pa.array([tree], pa.string()), "pos": [block], "size": [size], "digest": [_block(height, rows)[2].decode()]})


def _siblings(levels: list, k: int):
    """For each level: the states' place and the siblings to the left and right of node ``k``'s line."""
    for runs, states in levels:
        run, slot = k // FANOUT, k % FANOUT
        yield states[run][slot], b"".join(runs[run][:slot]), b"".join(runs[run][slot + 1 :])
        k = run


def node_paths(height: int, key: tuple, rows: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of every node of a block, given that of the block."""
    rows, levels, _ = _block(height, rows)
    upper, subroot = above.column("path")[0].as_py(), above.column("subroot")[0].as_py()
    paths = [[{"left": a.decode(), "right": b.decode()} for _, a, b in _siblings(levels, k)] + upper for k in range(len(rows))]
    path = pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
    return pa.table({"tree": rows.column("tree"), "pos": rows.column("pos"), "subroot": pa.array([subroot] * len(rows), pa.string()), "path": path})


def fold_leaves(height: int, key: tuple, rows: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's siblings, hashed, and the root that its changed digest leads to."""
    rows, levels, _ = _block(height, rows)
    upper = [(x["left"].encode(), x["right"].encode()) for x in above.column("path")[0].as_py()]
    kept = [(sha256(left), right) for left, right in upper]
    shared = b"".join(left + right for left, right in upper)
    roots, proofs = [], []
    for k, digest in enumerate(rows.column("changed").to_pylist()):
        node, proof = digest.encode(), sha256()
        for state, left, right in _siblings(levels, k):
            node = folded(state, node, right)
            proof.update(left + right)
        for state, right in kept:
            node = folded(state, node, right)
        proof.update(shared)
        roots.append(node.decode())
        proofs.append(proof.hexdigest())
    subroot = pa.array([above.column("subroot")[0].as_py()] * len(rows), pa.string())
    return pa.table(
        {"id": rows.column("id"), "leaf": rows.column("digest"), "subroot": subroot, "proof_sha256": proofs, "folded_root": roots}
    )


# ---- trees ----------------------------------------------------------------------


def numbered(rows: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """Add ``pos``, a row's place within its ``tree`` in ascending ``order``, and ``size``, the tree's rows."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ordered.withColumn("at", F.monotonically_increasing_id()), folder, name)
    # The id counts the rows of a partition from a multiple of 2**33 on.
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("its_tree"), F.col("part").alias("its_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"),
    )
    same = F.col("tree").eqNullSafe(F.col("its_tree")) & (part == F.col("its_part"))
    return placed.join(parts, same).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "its_tree", "its_part", "shift")


def stages(nodes: DataFrame, height: int, folder: str, name: str) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on to one node for each tree."""
    found, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(found) == 1 or largest > 1:
        largest = -(-largest // FANOUT**height)
        tops = found[-1].select("tree", "pos", "size", "digest").groupBy("tree", _block_of(height)).applyInArrow(lambda key, rows: top_node(height, key, rows), NODES)
        found.append(stored(tops, folder, f"{name}-{len(found)}"))
    return found


def _block_of(height: int) -> Column:
    return F.expr(f"pos div {FANOUT**height}").alias("block")


def _descend(nodes: DataFrame, above: DataFrame, height: int, function: Callable, schema: str) -> DataFrame:
    return nodes.groupBy("tree", _block_of(height)).cogroup(above.groupBy("tree", "pos")).applyInArrow(lambda key, rows, above: function(height, key, rows, above), schema)


def fold_changes(
    spark: SparkSession, rows: DataFrame, tree: str, id: str, leaf: Column, changed: Column, height: int = BLOCK_LEVELS
) -> DataFrame:
    """Build the manifest of ``rows`` and fold each row's ``changed`` digest into its root.

    ``leaf`` and ``changed`` are digests as lower-case hexadecimal text.  Rows with equal
    ``tree`` values form a subtree, in ascending order of ``id`` (null first, equal ids by
    leaf); subtrees are ordered by ``tree``, null first.  Returns id, leaf, subroot, root,
    proof_sha256 (of the siblings on the way to the root, each level from left to right),
    folded_root and verified (whether that equals the root).  A single row is its own root
    and has no siblings.  Other columns are ignored; an empty table gives no rows.
    """
    folder = shared_folder(spark, "manifest")
    leaves = rows.select(
        F.col(tree).cast("string").alias("tree"), F.col(id).cast("long").alias("id"), leaf.alias("digest"), changed.alias("changed")
    )
    groups = stages(numbered(leaves, ["id", "digest", "changed"], folder, "leaves"), height, folder, "groups")
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    subroots = numbered(subroots, ["group"], folder, "subroots")
    top = stages(subroots, height, folder, "top")
    root = top[-1].first()
    root = F.lit(root.digest if root else None)

    no_path = F.array().cast("array<struct<left: string, right: string>>")
    above = top[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), no_path.alias("path"))
    for nodes in reversed(top[:-1]):
        above = _descend(nodes.select("tree", "pos", "size", "digest"), above, height, node_paths, PATHS)
    # From the places of the subroots in the top tree to the trees that they stand for.
    places = subroots.select("pos", "group", "digest")
    above = above.select("pos", "path").join(places, "pos").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "path"
    )
    above = stored(above, folder, "subroot-paths")
    for nodes in reversed(groups[1:-1]):
        above = _descend(nodes, above, height, node_paths, PATHS)
    found = _descend(
        groups[0], above, height, fold_leaves, "id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return found.select(
        "id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
