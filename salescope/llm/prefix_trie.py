"""The trie of conversations that begin alike, found by peeling off turn after turn.

Conversations that share their first turns can share the work on them. A node of
the trie is a sequence of turns that at least one conversation begins with.

The longest conversations are taken first: equal ones are one node. Then every
node loses its last turn, the conversations that end at the new length join, and
what is equal now is one node of the next level, which sums up what the nodes it
was made from know about the part below them. So each level is found and
aggregated in one grouping, and a level has never more rows than there are
different beginnings. Levels with few turns are peeled off together, each subtree
in one task, so a few very long conversations do not need a grouping for each of
their turns. Turns are compared by their SHA-256, so no grouping moves any text.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.session import materialize

#: Ids of conversations that lie so close are joined to one text before they are hashed.
_ID_BITS = 12

#: A node: what is known of the conversations and nodes below it, its own key and its parent's.
_NODE = (
    "conv long, depth int, path array<binary>, words array<long>, n long, children long, leaves long, saved long, "
    "key binary, up binary"
)


def conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: the id and ``turns``, an array of each turn's hash and number of words.

    Turns are ordered by number, null first, then by role and hash. A null role
    or text counts as empty; rows without an id are left out; a repeated row is a
    repeated turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turn = F.struct(
        F.col(turn_column).alias("turn"), role.alias("role"), F.unhex(F.sha2(whole, 256)).alias("hash"), words.alias("words")
    )
    known = turns.where(F.col(id_column).isNotNull())
    ordered = known.groupBy(id_column).agg(F.array_sort(F.collect_list(turn), _by_turn).alias("turns"))
    return ordered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["hash"].alias("hash"), t["words"].alias("words"))))


def _by_turn(a: Column, b: Column) -> Column:
    """Order of two turns; a null number comes first."""
    result = F.when(a["turn"].isNull() & b["turn"].isNotNull(), -1).when(a["turn"].isNotNull() & b["turn"].isNull(), 1)
    for field in ("turn", "role", "hash"):
        result = result.when(a[field] < b[field], -1).when(a[field] > b[field], 1)
    return result.otherwise(0)


def _paths(talks: DataFrame, id_column: str) -> DataFrame:
    """``(conv, depth, path, words)``: ``path`` has a key for every beginning of a conversation, the empty one first.

    Each key is the hash of the key before it and of the next turn.
    """

    def run(batches):
        for batch in batches:
            paths = []
            for turns in batch["turns"].to_pylist():
                path = [b""]
                for turn in turns:
                    path.append(hashlib.sha256(path[-1] + turn["hash"]).digest())
                paths.append(path)
            words = [[t["words"] for t in turns] for turns in batch["turns"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], pa.array(paths, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))],
                names=["conv", "path", "words"],
            )

    known = talks.where(F.col(id_column).isNotNull() & F.col("turns").isNotNull())
    paths = known.select(F.col(id_column).cast("long").alias("conv"), "turns").mapInArrow(
        run, "conv long, path array<binary>, words array<long>"
    )
    return paths.select("conv", F.size("words").alias("depth"), "path", "words")


def _ends(ended: DataFrame) -> DataFrame:
    """``(key, ends_sha256)``: the hash of the rising, comma-joined ids of the conversations with the same turns.

    However many there are, they are joined in parts of nearby ids, and one task
    only reads these parts in order.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv")), ",")
    parts = ended.groupBy(F.element_at("path", -1).alias("key"), F.shiftright("conv", _ID_BITS).alias("part")).agg(ids.alias("ids"))

    def run(batches):
        key = state = None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if k == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256()
                state.update(ids.encode())
            yield _hash_rows(done)
        if key is not None:
            yield _hash_rows([(key, state.hexdigest())])

    return parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def _hash_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, names=["key", "ends_sha256"])


def _one_level(rows: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level. ``rows`` are conversations that end there and nodes of the level below."""
    children = F.col("found").cast("long")
    path, words = F.slice("path", 1, depth + 1), F.slice("words", 1, depth)
    own = F.element_at("words", -1) if depth else F.lit(0)
    return (
        rows.select(path.alias("path"), words.alias("words"), "conv", "n", children.alias("children"), "leaves", "saved")
        .groupBy("path", "words")
        .agg(F.min("conv").alias("conv"), *[F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")])
        .select(
            "conv", F.lit(depth).alias("depth"), "path", "words", "n", "children",
            F.greatest("leaves", F.lit(1).cast("long")).alias("leaves"),
            (F.col("saved") + (F.col("n") - 1) * own).alias("saved"),
            F.element_at("path", -1).alias("key"),
            (F.element_at("path", -2) if depth else F.lit(None).cast("binary")).alias("up"),
        )
    )


def _some_levels(rows: DataFrame, top: int) -> DataFrame:
    """The nodes of all levels from the deepest up to ``top``, those below one node of level ``top`` in one task.

    Only the nodes of level ``top`` keep their path, which is what goes on upwards.
    """

    schema = tables.arrow_schema(_NODE)

    def peel(block: pa.Table) -> pa.Table:
        waiting: dict[int, list[dict]] = {}
        for row in block.to_pylist():
            waiting.setdefault(row["depth"], []).append(row)
        found = []
        for depth in range(max(waiting), top - 1, -1):
            level: dict[bytes, dict] = {}
            for row in waiting.pop(depth, []):
                # Equal up to here: the first of them becomes the node.
                node = level.setdefault(row["path"][depth], row | {"depth": depth, "n": 0, "children": 0, "leaves": 0, "saved": 0})
                node["conv"] = min(node["conv"], row["conv"])
                for c in ("n", "children", "leaves", "saved"):
                    node[c] += row[c]
            for key, node in level.items():
                path, words = node["path"], node["words"]
                node["leaves"] = max(node["leaves"], 1)
                node["saved"] += (node["n"] - 1) * words[depth - 1] if depth else 0
                if depth > top:
                    waiting.setdefault(depth - 1, []).append(node | {"children": 1})
                kept = {"path": None, "words": None} if depth > top else {"path": path[: depth + 1], "words": words[:depth]}
                found.append(node | kept | {"key": key, "up": path[depth - 1] if depth else None})
        return pa.Table.from_pylist(found, schema=schema)

    # A node found before counts as one child of the node one turn shorter.
    child = F.col("found").cast("int")
    rows = rows.withColumns({"children": child.cast("long"), "depth": F.col("depth") - child}).drop("found")
    return rows.groupBy(F.element_at("path", top + 1)).applyInArrow(peel, _NODE)


def prefix_trie(talks: DataFrame, id_column: str = "conv_id", turns_at_once: int = 1 << 10) -> DataFrame:
    """Every node of the trie of ``talks`` (as ``conversations`` gives them).

    Columns: the id, the smallest of the conversations that begin with the node;
    ``depth``, its number of turns; ``parent_<id>``, null for the root;
    ``n_convs``, how many begin with it; ``n_children``; ``n_leaves``, childless
    nodes from it downwards; ``saved_tokens``, the words that need not be read
    again if every node from it downwards is read once instead of once per
    conversation; ``ends_sha256``, the hash of the rising, comma-joined ids of the
    conversations that end there.

    Ids are whole numbers. A conversation without turns ends at the root. Without
    conversations there is no root and no row. Levels that hold at most
    ``turns_at_once`` turns together, as those of a few very long conversations
    do, are peeled off in one step.
    """
    ended = materialize(_paths(talks, id_column), "conversations")
    sizes = {r["depth"]: r["count"] for r in ended.groupBy("depth").count().collect()}
    zero = F.lit(0).cast("long")
    ends = ended.select(
        "conv", "depth", "path", "words", F.lit(1).cast("long").alias("n"), zero.alias("children"), zero.alias("leaves"),
        zero.alias("saved"), F.lit(False).alias("found"),
    )
    columns = ends.columns[:-1]

    steps: list[DataFrame] = []
    above, alive = max(sizes, default=-1), 0
    while above >= 0:
        top, rows, turns = above + 1, alive, 0
        while top > 0 and turns + rows + sizes.get(top - 1, 0) <= turns_at_once:
            top -= 1
            rows += sizes.get(top, 0)
            turns += rows
        few = top <= above
        top = min(top, above)
        parts = ends.where(F.col("depth").between(top, above))
        if steps:
            parts = parts.union(steps[-1].where(F.col("depth") == above + 1).select(*columns, F.lit(True)))
        level = _some_levels(parts, top) if few else _one_level(parts, top)
        steps.append(materialize(level, "trie_levels"))
        above, alive = top - 1, steps[-1].where(F.col("depth") == top).count()
    if not steps:
        steps = [_one_level(ends, 0).limit(0)]

    nodes = reduce(DataFrame.union, [s.drop("path", "words") for s in steps])
    parents = nodes.where("children > 0").select(F.col("key").alias("up"), F.col("conv").alias("parent"))
    return (
        nodes.join(parents, "up", "left")
        .join(_ends(ended), "key", "left")
        .select(
            F.col("conv").alias(id_column),
            F.col("depth").cast("long").alias("depth"),
            F.col("parent").alias(f"parent_{id_column}"),
            F.col("n").alias("n_convs"),
            F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
