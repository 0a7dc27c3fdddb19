"""A Merkle manifest of a table: one hash for every row, every group of rows and the whole table.

The rows of a group are the leaves of a tree in which every eight consecutive
nodes have a parent, and the tops of all groups are the leaves of one more tree.
Whoever knows the top hash can tell whether a row they received is the row that
the manifest was made from: the row's hash is folded with its siblings, level by
level, and must give the top.

Blocks of 4096 consecutive nodes are whole subtrees, each built in one task, so
memory does not grow with the table and a table of any size takes few passes. A
parent keeps a copy of its hash state before each child. Folding another hash
into a child's place resumes that state, so only the siblings to the right are
hashed again, never those to the left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import materialize

CHILDREN = 8
_LEVELS = 4
#: Nodes in a block, which is a subtree of ``_LEVELS`` levels.
BLOCK = CHILDREN**_LEVELS
_HEX = 64

_NODE = "tree string, pos long, size long, digest string"
_PLACE = "tree string, pos long, top string, left array<string>, right array<string>"


def digest(*values: Column) -> Column:
    """SHA-256 in lower-case hex of values in order: each as its number of UTF-8 bytes, ``:`` and the text; ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


class Subtree:
    """The nodes above some consecutive nodes, with every parent's hash state before each of its children.

    ``levels`` fixes the height; without it the tree grows until one node remains.
    """

    def __init__(self, nodes: Sequence[str], levels: int | None = None):
        self.runs: list[list[bytes]] = []
        self.states: list[list] = []
        level = [n.encode() for n in nodes]
        while len(self.runs) < levels if levels is not None else len(level) > 1:
            runs, states, parents = [], [], []
            for at in range(0, len(level), CHILDREN):
                run = level[at : at + CHILDREN]
                state = hashlib.sha256()
                for child in run:
                    states.append(state.copy())
                    state.update(child)
                runs.append(b"".join(run))
                parents.append(state.hexdigest().encode())
            self.runs.append(runs)
            self.states.append(states)
            level = parents
        self.top = level[0]

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """The hashes left and right of node ``i`` under its parent, then those of its parent, and so on."""
        found = []
        for runs in self.runs:
            run, at = runs[i // CHILDREN], i % CHILDREN * _HEX
            found.append((run[:at], run[at + _HEX :]))
            i //= CHILDREN
        return found

    def fold(self, i: int, replacement: bytes) -> bytes:
        """The top if ``replacement`` stood in the place of node ``i``."""
        for runs, states in zip(self.runs, self.states):
            state = states[i].copy()
            state.update(replacement)
            state.update(runs[i // CHILDREN][(i % CHILDREN + 1) * _HEX :])
            replacement = state.hexdigest().encode()
            i //= CHILDREN
        return replacement


def _subtree(block: pa.Table) -> Subtree:
    """The subtree of a block, whose rows are in order. Trees of several blocks have only full-height ones."""
    return Subtree(block["digest"].to_pylist(), _LEVELS if block["size"][0].as_py() > BLOCK else None)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place in their ``tree`` by ``order``, and ``size``, the number of rows of the tree.

    Rows are sorted by ranges, so a tree with most of them is dealt over many
    tasks; a small table of row counts then tells where each range begins.
    """
    order = ("tree", *order)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("place", F.monotonically_increasing_id()), "manifest_nodes")
    ranged = ranged.withColumn("part", F.shiftright("place", 33))
    counts = ranged.groupBy("tree", "part").agg(F.min("place").alias("begin"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("begin")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return ranged.join(starts, ["tree", "part"]).withColumn("pos", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes dealt by block over all partitions: hashing costs time that the size of the rows does not show."""
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.withColumn("block", F.expr(f"pos div {BLOCK}")).repartition(n, "tree", "block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The node above every block, numbered in its tree."""

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        tree, pos, size = (block[c][0].as_py() for c in ("tree", "block", "size"))
        row = {"tree": tree, "pos": pos, "size": -(-size // BLOCK), "digest": _subtree(block).top.decode()}
        return pa.Table.from_pylist([row])

    columns = _in_blocks(nodes.select("tree", "pos", "size", "digest"))
    return materialize(columns.groupBy("tree", "block").applyInArrow(climb, _NODE), "manifest_tops")


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, those above their blocks, and so on until every tree has one."""
    stages = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        stages.append(_tops(stages[-1]))
        largest = -(-largest // BLOCK)
    return stages


def _places(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For every node the siblings on its way up, given those of the node above its block."""

    def descend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, up = block.sort_by("pos"), above.to_pylist()[0]
        subtree, rows = _subtree(block), []
        for i, pos in enumerate(block["pos"].to_pylist()):
            own = subtree.siblings(i)
            left, right = [s.decode() for s, _ in own] + up["left"], [s.decode() for _, s in own] + up["right"]
            rows.append({"tree": up["tree"], "pos": pos, "top": up["top"], "left": left, "right": right})
        return pa.Table.from_pylist(rows)

    return materialize(_with_above(nodes.select("tree", "pos", "size", "digest"), above).applyInArrow(descend, _PLACE), "manifest_places")


def _with_above(nodes: DataFrame, above: DataFrame):
    """Every block of nodes together with the place of the node above it."""
    return _in_blocks(nodes).groupBy("tree", "block").cogroup(above.withColumn("block", F.col("pos")).groupBy("tree", "block"))


def manifest(
    rows: DataFrame, leaf: Column, received: Column, id_column: str = "doc_id", group_column: str = "lang"
) -> DataFrame:
    """Build the manifest of ``leaf`` hashes and check the ``received`` hashes against it.

    Columns: the id; ``leaf``; ``subroot``, the top of the row's group; ``root``,
    the top of all; ``proof_sha256``, the hash of all siblings on the way up;
    ``folded_root``, what the received hash and those siblings give; and
    ``verified``, whether that is the root.

    The rows of a group are ordered by id, then by hash, null ids first, so
    repeated rows and ids each have their own leaf. Groups are ordered by name, a
    null group first. A group of one row is its own top, and so is a single group.
    An empty table gives no rows.
    """
    # A name that is never null and keeps the order of groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = _numbered(
        rows.select(F.col(id_column).alias("id"), tree.alias("tree"), leaf.alias("digest"), received.alias("received")),
        "id", "digest", "received",
    )
    stages = _stages(leaves)
    groups = _numbered(stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    over_groups = _stages(groups)

    root = over_groups[-1].select("digest").first()
    root = root[0] if root else ""
    no_siblings = F.array().cast("array<string>")
    places = over_groups[-1].select("tree", "pos", F.lit(root).alias("top"), no_siblings.alias("left"), no_siblings.alias("right"))
    for nodes in reversed(over_groups[:-1]):
        places = _places(nodes, places)
    places = places.drop("tree", "top").join(groups.select("pos", "name", "digest"), "pos")
    places = places.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("top"), "left", "right"
    )
    for nodes in reversed(stages[1:-1]):
        places = _places(nodes, places)

    names = ["id", "leaf", "subroot", "proof_sha256", "folded_root"]

    def check(block: pa.Table, above: pa.Table) -> pa.Table:
        block, up = block.sort_by("pos"), above.to_pylist()[0]
        subtree = _subtree(block)
        left, right = ([s.encode() for s in up[side]] for side in ("left", "right"))
        states, proofs, folded = [hashlib.sha256(s) for s in left], [], []
        beyond = b"".join(a + b for a, b in zip(left, right))
        for i, received in enumerate(block["received"].to_pylist()):
            proofs.append(hashlib.sha256(b"".join(a + b for a, b in subtree.siblings(i)) + beyond).hexdigest())
            node = subtree.fold(i, received.encode())
            for before, after in zip(states, right):
                state = before.copy()
                state.update(node)
                state.update(after)
                node = state.hexdigest().encode()
            folded.append(node.decode())
        tops = pa.array([up["top"]] * len(folded), pa.string())
        return pa.table([block["id"], block["digest"], tops, pa.array(proofs, pa.string()), pa.array(folded, pa.string())], names=names)

    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string"
    checked = _with_above(leaves, places).applyInArrow(check, schema)
    return checked.select(
        F.col("id").alias(id_column), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
