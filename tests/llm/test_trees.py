"""The prefix trie and the Merkle manifest against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from salescope.llm import manifest, prefix_trie


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_trie(talks):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])

    def below(node):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(k) for k in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {
        (min(m), len(n)): (
            min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n),
            sha(",".join(str(c) for c in sorted(m) if talks[c] == n)),
        )
        for n, m in members.items()
    }


def test_trie_equals_plain_version(spark):
    rng = random.Random(3)
    talks = {i * 700 - 5000: tuple((r, "a b" * rng.randint(0, 1) + "é") for r in rng.choices("us", k=rng.randint(0, 5))) for i in range(150)}
    talks[7] = talks[9] = (("", ""), ("u", "a\tb c  "), ("u", "x" * 100000))
    rows = [(c, n, r or None, x or None, 1) for c, turns in talks.items() for n, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "u", "no id", 1)], "conv_id long, turn long, role string, text string, n int")
    found = prefix_trie.conversations(turns)
    empty = spark.createDataFrame([(c,) for c, t in talks.items() if not t], "conv_id long")
    found = found.unionByName(empty.withColumn("turns", F.array().cast(found.schema["turns"].dataType)))
    # One level after the other, some together, and all at once.
    for at_once in (0, 100, 1 << 20):
        nodes = {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie.prefix_trie(found, turns_at_once=at_once).collect()}
        assert nodes == plain_trie(talks)


def test_turn_order_and_empty_conversations(spark):
    turns = spark.createDataFrame([(1, 2, "b"), (1, None, "a"), (1, 0, "c"), (2, 0, "c"), (2, None, "a"), (2, 2, "b")], "id long, turn int, text string")
    talks = prefix_trie.conversations(turns.withColumn("role", F.lit("u")), "id")
    nodes = prefix_trie.prefix_trie(talks, "id").collect()
    assert sorted((r["depth"], r["n_convs"], r["id"], r["parent_id"]) for r in nodes) == [(0, 2, 1, None), (1, 2, 1, 1), (2, 2, 1, 1), (3, 2, 1, 1)]
    assert prefix_trie.prefix_trie(talks.limit(0), "id").count() == 0


def plain_manifest(rows):
    """``{(group, place): (leaf, subroot, root, proof, folded)}`` of ``(group, leaf, received)`` in order."""

    def tree(level):
        levels = [level]
        while len(levels[-1]) > 1:
            levels.append([sha(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
        return levels

    groups = defaultdict(list)
    for group, leaf, received in rows:
        groups[group].append((leaf, received))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: tree([leaf for leaf, _ in groups[g]]) for g in names}
    top = tree([own[g][-1][0] for g in names])
    found = {}
    for k, g in enumerate(names):
        for i, (leaf, node) in enumerate(groups[g]):
            proof = ""
            for levels, at in ((own[g], i), (top, k)):
                for level in levels[:-1]:
                    left, right = level[at // 8 * 8 : at], level[at + 1 : at // 8 * 8 + 8]
                    proof += "".join(left + right)
                    node, at = sha(*left, node, *right), at // 8
            found[g, i] = (leaf, own[g][-1][0], top[-1][0], sha(proof), node)
    return found


def test_manifest_equals_plain_version(spark):
    # Groups of one row, of one more than full blocks, without a name, and more groups than a run holds.
    sizes = {None: 3, "": 1, "é": 9, "z": 2 * manifest.BLOCK + 1, **{f"g{i}": i for i in range(1, 11)}}
    rows = [(i, g, f"text {i}" if i % 5 else None, i % 3 == 0) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, digest boolean")
    leaf = manifest.digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    changed = manifest.digest(F.col("doc_id"), F.col("lang"), F.when(F.col("digest"), F.upper("text")).otherwise(F.col("text")))

    def h(i, g, t):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, g, t)))

    want = plain_manifest([(g, h(i, g, t), h(i, g, t.upper() if t and d else t)) for i, g, t, d in rows])
    found = {r["leaf"]: r for r in manifest.manifest(table, leaf, changed).collect()}
    assert len(found) == len(rows)
    for leaf_hash, subroot, root, proof, folded in want.values():
        r = found[leaf_hash]
        assert (r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) == (subroot, root, proof, folded)
        assert r["verified"] == (folded == root)


def test_manifest_of_repeated_rows_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, lang string")
    leaf = manifest.digest(F.col("doc_id"), F.col("lang"))
    found = manifest.manifest(table, leaf, leaf)
    assert found.count() == 4 and found.where("verified").count() == 4
    one = manifest.manifest(table.where("lang IS NULL"), leaf, leaf).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof_sha256"] == sha("")
    assert manifest.manifest(table.limit(0), leaf, leaf).count() == 0
