"""Join texts whose sets of word sequences have a Jaccard similarity of at least a threshold.

The join is exact. It works in these steps:

1. Texts with equal sets are one node from then on, however many there are.
2. All sequences get one order: rare ones first, then those that many texts
   share. A set's *prefix* is its beginning in that order. Two similar sets
   miss so few of each other's elements that their prefixes must meet: in a
   rare sequence, or in two frequent ones of the same class. So rare sequences
   are keys by themselves, and frequent ones only in pairs; the prefix is
   extended until this is sure.
3. Every key draws one of the nodes that meet under it. What is kept are the
   meetings with drawn nodes, one row for two nodes however many keys they share.
4. Each node is first compared with one of the drawn nodes that it meets. This
   links most of every group of near copies.
5. Nodes that meet the same drawn node and are still in different components are
   compared in blocks, first by *sketches*: a few bits for every set, from which
   follows how many elements two sets differ in at least. Only the texts of
   nodes that can still be similar are sent.

Which sequences count as frequent decides how much is compared, never what is
found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables, textarrays
from salescope.llm.components import connected_components
from salescope.llm.frequent import most_frequent
from salescope.session import materialize

WORDS = 5
#: Similarity in hundredths.
SIMILAR = 80
#: Texts of one task that must share a sequence before it counts as frequent.
_FREQUENT = 8
#: Sets below this size have too few elements for pairs; all their sequences are keys by themselves.
_PAIRED_SIZE = 64
_HUB_SLICE = 1000
#: Texts and sequences in one block; two blocks are compared at a time.
_BLOCK_TEXTS = 512
_BLOCK_SEQUENCES = 1 << 21
#: Bytes of text whose words are found at once.
_CHUNK_BYTES = 512 << 10


def shingle_sets(chunk: textarrays.Chunk, words: int = WORDS) -> list[np.ndarray]:
    """Rising hashes of the different word sequences of each text; a shorter text is one sequence, an empty one none."""
    found = textarrays.words(chunk)
    hashes = textarrays.word_hashes(chunk, found)
    starts = np.arange(len(hashes))
    ends = np.minimum(starts + words, np.repeat(found.first[1:], np.diff(found.first)))
    sequences = textarrays.span_hashes(hashes, starts, ends)
    out = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        own = np.sort(sequences[a : max(b - words + 1, min(a + 1, b))])
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    both = np.array([textarrays.mix(shingles).sum(), np.bitwise_xor.reduce(shingles)], np.uint64)
    return int(textarrays.span_hashes(both, np.array([0]), np.array([2])).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of one to two times as many classes as the set has elements: is their number in the class odd?"""
    classes = max(16, 1 << len(shingles).bit_length())
    held = np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes)
    return np.packbits((held & 1).astype(bool)).tobytes()


def least_differences(sketches: list[bytes]) -> np.ndarray:
    """How many elements are at least in only one of two sets, for every two, as a square matrix.

    Common elements change the same bits of both sketches, so every bit that
    differs stands for another element. A sketch twice as long as the other is
    folded first; for still longer ones nothing is known, which is 0.
    """
    sizes = np.array([len(s) for s in sketches])
    out = np.zeros((len(sketches), len(sketches)), np.int64)
    for size in np.unique(sizes):
        own, longer = np.flatnonzero(sizes == size), np.flatnonzero(sizes == 2 * size)
        held = np.frombuffer(b"".join(sketches[i] for i in own), np.uint8).reshape(-1, size)
        halves = np.frombuffer(b"".join(sketches[i] for i in longer), np.uint8).reshape(-1, 2, size)
        bits = np.unpackbits(np.concatenate([held, halves[:, 0] ^ halves[:, 1]]), axis=1).astype(np.float32)
        ones = bits.sum(axis=1)
        differ = ones[: len(own), None] + ones - 2 * (bits[: len(own)] @ bits.T)
        both = np.concatenate([own, longer])
        out[np.ix_(own, both)] = differ
        out[np.ix_(both, own)] = differ.T
    return out


def _sets(batches) -> Iterator[tuple[pa.RecordBatch, slice, list[np.ndarray]]]:
    for batch in batches:
        for chunk in textarrays.chunks(batch.column(batch.num_columns - 1), _CHUNK_BYTES):
            yield batch, chunk.rows, shingle_sets(chunk)


def _members(docs: DataFrame) -> DataFrame:
    """``(id, n, node, sketch)`` of every text; node and sketch of an empty text are null."""

    def run(batches):
        for batch, rows, sets in _sets(batches):
            nodes = [node_of(s) if len(s) else None for s in sets]
            sketches = [sketch(s) if len(s) else None for s in sets]
            columns = [pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *columns], names=["id", "n", "node", "sketch"])

    return docs.mapInArrow(run, "id long, n long, node long, sketch binary")


def _shared_sequences(docs: DataFrame) -> DataFrame:
    """``(key, n)``: sequences that several different texts of a task hold, and in how many texts they are."""

    def run(batches):
        seen, every = set(), []

        def counted():
            keys, n = np.unique(np.concatenate(every), return_counts=True)
            often = n >= _FREQUENT
            return pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(n[often])], names=["key", "n"])

        held = 0
        for _, _, sets in _sets(batches):
            for s in sets:
                if len(s) and (node := node_of(s)) not in seen:
                    seen.add(node)
                    every.append(s)
                    held += len(s)
            if held > 1 << 22:
                yield counted()
                seen, every, held = set(), [], 0
        if every:
            yield counted()

    return docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Keys:
    """Keys under which a set must meet every similar set."""

    def __init__(self, frequent: np.ndarray, similar: int = SIMILAR):
        self.frequent, self.similar = frequent, similar
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[frequent >> np.uint64(42)] = True

    def is_frequent(self, shingles: np.ndarray) -> np.ndarray:
        out = self.maybe[shingles >> np.uint64(42)]
        at = np.flatnonzero(out)
        if len(at):
            place = np.minimum(np.searchsorted(self.frequent, shingles[at]), len(self.frequent) - 1)
            out[at] = self.frequent[place] == shingles[at]
        return out

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys and, if all are rare sequences, how many elements of the set come before each; else -1."""
        n = len(shingles)
        missing = n - -(-self.similar * n // 100)
        often = self.is_frequent(shingles)
        rare = shingles[~often]
        if len(rare) > missing:
            return rare[: missing + 1], np.arange(missing + 1)
        common = shingles[often]
        keys = [rare]
        # A partner may be of the next size class, which pairs frequent sequences otherwise: meet it in its own way too.
        smallest, largest = -(-self.similar * n // 100), 100 * n // self.similar
        if smallest < _PAIRED_SIZE:
            keys.append(common[: missing + 1 - len(rare)])
        for level in range(max(smallest, _PAIRED_SIZE).bit_length(), largest.bit_length() + 1):
            classes = int(0.15 * (1 << level - 1))
            kind = (textarrays.mix(common) % np.uint64(classes)).astype(np.int64)
            order = np.argsort(kind, kind="stable")
            again = np.zeros(len(common), dtype=bool)  # all but the first of a class make one more miss necessary
            again[order[1:]] = kind[order[1:]] == kind[order[:-1]]
            end = int(np.searchsorted(np.cumsum(again), missing + 1 - len(rare))) + 1
            order = order[order < end]
            kind, part = kind[order], common[order]
            for step in range(1, len(part)):
                same = np.flatnonzero(kind[step:] == kind[:-step])
                if not len(same):
                    break
                keys.append(textarrays.mix(part[same] * np.uint64(3) + part[same + step] + np.uint64(level)))
        every = np.concatenate(keys)
        return every, np.full(len(every), -1)


def _keyed(docs: DataFrame, frequent, similar: int) -> DataFrame:
    """``(key, node, n, before)`` for the different sets of each task."""

    def run(batches):
        keys_of, seen = Keys(frequent.value, similar), set()
        for _, _, sets in _sets(batches):
            found = []
            for s in sets:
                if len(s) and (node := node_of(s)) not in seen:
                    seen.add(node)
                    found.append((node, len(s), *keys_of(s)))
            if found:
                sizes = [len(f[2]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([f[2] for f in found]).view(np.int64)),
                        pa.array(np.repeat(np.array([f[0] for f in found], np.int64), sizes)),
                        pa.array(np.repeat(np.array([f[1] for f in found], np.int32), sizes)),
                        pa.array(np.concatenate([f[3] for f in found]).astype(np.int32)),
                    ],
                    names=["key", "node", "n", "before"],
                )

    return docs.mapInArrow(run, "key long, node long, n int, before int")


def _meetings(keyed: DataFrame) -> DataFrame:
    """``(a, b)`` for every node ``b`` that meets ``a``, the node drawn for a key, with their number ``s`` of such keys.

    The rows are dealt out before the window, which would otherwise shuffle what it compares as a further column.
    """
    drawn = F.min(F.struct(F.xxhash64("node"), "node", "n", "before")).over(Window.partitionBy("key"))
    met = keyed.repartition("key").withColumn("hub", drawn).where("node <> hub.node")
    pairs = met.selectExpr(
        "hub.node AS a", "node AS b", "hub.n AS n_a", "n AS n_b", "hub.before AS before_a", "before AS before_b"
    )
    return pairs.groupBy("a", "b").agg(
        F.count("*").alias("s"), *[F.max(c).alias(c) for c in ("n_a", "n_b", "before_a", "before_b")]
    )


def _best_partners(meetings: DataFrame, similar: int) -> DataFrame:
    """One partner ``a`` for every node ``b`` that meets one which can be similar enough: that with most common keys.

    Of two prefixes in the same order, the one that ends first shows all its
    elements that the other set lacks. Up to the last common one this also
    holds for the other prefix. What is lacking bounds what can be common.
    """
    ends_first = [F.expr(f"ceil({similar} * {n} / 100) - 1 + s") for n in ("n_a", "n_b")]
    ends_later = [F.expr("n_a - before_a - 1 + s"), F.expr("n_b - before_b - 1 + s")]
    common = F.greatest(F.least(ends_first[0], ends_later[1]), F.least(ends_later[0], ends_first[1]))
    unsure = F.least("before_a", "before_b") < 0
    enough = (100 + similar) * common >= similar * (F.col("n_a") + F.col("n_b"))
    sizes = 100 * F.least("n_a", "n_b") >= similar * F.greatest("n_a", "n_b")
    return meetings.where(sizes & (unsure | enough)).groupBy("b").agg(F.max_by("a", F.struct("s", "a")).alias("a"))


_FILTER_BITS = 26


def _texts_of(docs: DataFrame, one_each: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, text)`` of ``nodes``, a column of different ones.

    A bitmap of fixed size drops most other texts before the join. At worst it
    drops none.
    """
    needed = materialize(one_each.select("node", "id").join(nodes, "node"), "needed")
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - _FILTER_BITS)
    bits = F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))")
    words = needed.select(place.alias("place")).groupBy(F.expr("place DIV 64").alias("word")).agg(bits.alias("bits"))
    words = words.toArrow()
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield batch.filter(pa.array((sent.value[at >> 6] >> (at & 63)) & 1 == 1))

    placed = docs.select(place.alias("place"), "id", "text")
    return placed.mapInArrow(run, placed.schema).join(needed, "id").select("node", "text")


def _verified(pairs: DataFrame, docs: DataFrame, one_each: DataFrame, similar: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough.

    The text of ``a`` is sent once for every thousand partners, which follow it
    in the sorted partition, so no group is held in memory.
    """
    degree = F.count("*").over(Window.partitionBy("a"))
    part = F.pmod(F.xxhash64("b"), F.ceil(degree / F.lit(_HUB_SLICE)))
    sliced = materialize(pairs.select("a", "b", part.alias("part")), "pairs")
    nodes = sliced.select(F.col("a").alias("node")).union(sliced.select("b")).distinct()
    texts = materialize(_texts_of(docs, one_each, nodes), "texts")
    hubs = sliced.select("a", "part").distinct().join(texts, F.col("a") == F.col("node"))
    partners = sliced.join(texts, F.col("b") == F.col("node"))
    rows = hubs.select("a", "part", F.lit(None).cast("long").alias("b"), "text").union(
        partners.select("a", "part", "b", "text")
    )

    def run(batches):
        hub, own = None, None
        for batch, rows, sets in _sets(batches):
            firsts, seconds = batch.column(0)[rows].to_pylist(), batch.column(2)[rows].to_pylist()
            linked = []
            for a, b, s in zip(firsts, seconds, sets):
                if b is None:
                    hub, own = a, s
                elif a == hub:
                    common = len(own) + len(s) - len(np.union1d(own, s))
                    if 100 * common >= similar * (len(own) + len(s) - common):
                        linked.append((a, b))
            a, b = zip(*linked) if linked else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    dealt = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    return dealt.mapInArrow(run, "a long, b long")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of the sets have in common, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    column = (np.cumsum(shared) - 1)[place]
    kept = np.flatnonzero(shared[place])
    kept = kept[np.argsort(column[kept], kind="stable")]
    owner, column = owner[kept], column[kept]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        out += holds @ holds.T
    return out.astype(np.int64)


def _parts(found) -> Iterator[tuple]:
    """The columns and sets of every part, from batches sorted by their first column, the part."""
    rows = (
        row
        for batch, at, sets in found
        for row in zip(*[batch.column(i)[at].to_pylist() for i in range(batch.num_columns - 1)], sets)
    )
    for _, part in groupby(rows, key=itemgetter(0)):
        yield tuple(zip(*part))


def _in_blocks(meetings: DataFrame, components: DataFrame) -> DataFrame:
    """``(part, node, n, c)``: any two nodes of different components that meet under a key are in at least one common part.

    All nodes that meet the same drawn node, the ``home``, are cut into blocks
    of limited size, and a part is two such blocks.
    """
    homes = meetings.groupBy("a").agg(F.max("n_a").alias("n")).selectExpr("a AS home", "a AS node", "n")
    meeting = meetings.selectExpr("a AS home", "b AS node", "n_b AS n").union(homes).join(components, "node", "left")
    meeting = materialize(meeting.withColumn("c", F.coalesce("component", "node")).drop("component"), "meeting")
    blocks = F.greatest(F.ceil(F.count("*") / _BLOCK_TEXTS), F.ceil(F.sum("n") / _BLOCK_SEQUENCES))
    mixed = meeting.groupBy("home").agg(blocks.alias("blocks"), F.min("c").alias("x"), F.max("c").alias("y"))
    sized = meeting.join(mixed.where("x <> y").select("home", "blocks"), "home")
    own = sized.withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
    others = "explode(filter(sequence(0L, blocks - 1), other -> other <> own OR blocks = 1)) AS other"
    dealt = own.selectExpr("home", "node", "n", "c", "own", others)
    return dealt.selectExpr("xxhash64(home, least(own, other), greatest(own, other)) AS part", "node", "n", "c")


def _with_likely_partner(parts: DataFrame, one_each: DataFrame, similar: int) -> DataFrame:
    """``(part, node, c)`` of the nodes whose sketch allows that they are similar to one of another component."""
    rows = parts.join(one_each.select("node", "sketch"), "node").select("part", "node", "n", "c", "sketch")

    def run(batches):
        found = ((batch, slice(None), batch.column(batch.num_columns - 1).to_pylist()) for batch in batches)
        for parts, nodes, n, c, sketches in _parts(found):
            n, c = np.array(n), np.array(c)
            few = (100 + similar) * least_differences(sketches) <= (100 - similar) * np.add.outer(n, n)
            sizes = 100 * np.minimum.outer(n, n) >= similar * np.maximum.outer(n, n)
            at = np.flatnonzero((few & sizes & np.not_equal.outer(c, c)).any(axis=1))
            columns = [pa.array(np.array(x, np.int64)[at]) for x in (parts, nodes, c)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "node", "c"])

    dealt = rows.repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(run, "part long, node long, c long")


def _linked(nodes, components, sets: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """Links between similar sets that join components, as few as join all that are linked."""
    common, n = common_counts(sets), np.array([len(s) for s in sets])
    similar_sets = 100 * common >= similar * (np.add.outer(n, n) - common)
    group, links = np.array(components), []
    for i in range(len(sets)):
        partners = np.flatnonzero(similar_sets[i] & (group != group[i]))
        joined, first = np.unique(group[partners], return_index=True)
        links += [(nodes[i], nodes[j]) for j in partners[first]]
        group[np.isin(group, joined)] = group[i]
    return links


def _links_in_blocks(parts: DataFrame, docs: DataFrame, one_each: DataFrame, similar: int) -> DataFrame:
    """Links ``(a, b)`` that join all components with similar texts among those of a part."""
    likely = materialize(_with_likely_partner(parts, one_each, similar), "likely")
    texts = _texts_of(docs, one_each, likely.select("node").distinct())
    rows = likely.join(texts, "node").select("part", "node", "c", "text")

    def run(batches):
        for _, nodes, components, sets in _parts(_sets(batches)):
            links = _linked(nodes, components, list(sets), similar)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similar: int = SIMILAR
) -> DataFrame:
    """The group of near copies that every text belongs to: ``(id, n_shingles, component_id)``.

    Texts are linked if ``100 * common >= similar * all`` for their different
    five-word sequences in lower case; a shorter text is one sequence.
    ``component_id`` is the smallest id that links lead to. A null or empty text
    has no sequences and is linked with nothing. Ids are integers.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    members = materialize(_members(docs), "members")
    frequent = spark.sparkContext.broadcast(most_frequent(materialize(_shared_sequences(docs), "shared"), 1 << 20)[0])

    one_each = members.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))

    meetings = materialize(_meetings(_keyed(docs, frequent, similar)), "meetings")
    links = materialize(_verified(_best_partners(meetings, similar), docs, one_each, similar), "links")
    parts = _in_blocks(meetings, connected_components(links))
    links = materialize(links.union(_links_in_blocks(parts, docs, one_each, similar)), "links")

    groups = connected_components(links)
    named = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = named.where("node is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return named.join(smallest, "group", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest id. Empty texts all stay.

    Of rows with the same id the first counts, and a missing id comes after all
    others. The rows are written with their numbers, which thus stay the same
    however often they are read.
    """
    row = "number of the row"
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col(id_column).isNull(), F.col(id_column), F.col(row).alias("row"))
    groups = near_copies(numbered, row, text_column).join(numbered.select(row, id_column), row)
    kept = groups.groupBy("component_id").agg(F.min(order)["row"].alias(row)).select(row)
    # Only row numbers are compared here. What goes is mostly little, and then no text is shuffled to remove it.
    repeated = materialize(numbered.select(row).join(kept, row, "left_anti"), "repeated")
    return numbered.join(repeated, row, "left_anti").drop(row)


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(tables.read(spark, data_dir, "documents"))
