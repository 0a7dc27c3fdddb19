"""Pack tokenized texts into sequences of a fixed length, in order, with little padding.

Texts stand one after another, each closed by an end id. Sequences are cut from
this row of ids by dynamic programming: a window may end after a text, after a
sentence or, at a price, inside a long sentence, and the cuts with the least sum
of padding and penalties win. The best earlier cut within reach of a window is
the front of a monotone queue, so each possible cut is looked at once.

Tokenizing costs most, so each different word of a task is encoded once.
"""

from __future__ import annotations

import os
import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from salescope.llm import tables, textarrays

#: Ids a window may lack before a cut in a text, or in a sentence, is worth it.
SENTENCE_PENALTY, WORD_PENALTY = 8, 64
#: Inside a longer sentence there is a possible cut every so many ids.
LONGEST_STEP = 256

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[~textarrays.NOT_SPACE] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
# Marks that form pieces of their own; not ' (contractions), nor < and | (special tokens).
_KIND[[ord(c) for c in '!"#$%&()*+,-./:;=>?@[\\]^_`{}~']] = _MARK
_MAX_KNOWN = 1 << 21


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Ids of many texts by a tokenizer that lower-cases, drops white space and splits words from marks.

    Words of Latin letters and runs of marks are pieces that the vocabulary's
    merges see alone, so each different one is encoded once. Words with
    anything else in them are encoded whole, by the complete tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, text: bytes, whole: bool) -> list[int]:
        if whole:
            return self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return [t.id for t in self.model.tokenize(text.decode("latin-1").translate(self.letters))]

    def pieces(self, chunk: textarrays.Chunk) -> tuple[textarrays.Chunk, textarrays.Words, np.ndarray]:
        """The chunk in lower case, its pieces, and whether each must be encoded whole."""
        data = textarrays.LOWER[chunk.data]
        kind = _KIND[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)  # the two-byte letters of Latin-1, but for the signs × and ÷
        second = data[lead + 1]
        latin = (second != 0x97) & (second != 0xB7)
        lead, second = lead[latin], second[latin]
        kind[lead] = kind[lead + 1] = _LETTER
        upper = (second < 0x9F)
        data[lead[upper] + 1] += 0x20
        low = textarrays.Chunk(chunk.rows, data, chunk.bounds)
        found = textarrays.words(low)
        odd = np.concatenate([[0], np.cumsum(kind == _OTHER)])
        odd = np.flatnonzero(odd[found.ends] > odd[found.starts])
        if len(odd):
            step = np.zeros(len(data) + 1, np.int8)
            step[found.starts[odd]] += 1
            step[found.ends[odd]] -= 1
            inside = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
            kind[inside] = _OTHER
        new = np.ones(len(data), dtype=bool)
        new[1:] = kind[1:] != kind[:-1]
        new[found.starts] = True
        new &= kind != _SPACE
        starts = np.flatnonzero(new)
        word = np.searchsorted(found.starts, starts, side="right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), found.ends[word]) if len(starts) else starts
        return low, textarrays.Words(starts, ends, np.searchsorted(starts, chunk.bounds)), kind[starts] == _OTHER

    def __call__(self, chunk: textarrays.Chunk) -> tuple[np.ndarray, np.ndarray, textarrays.Words]:
        """All ids of the chunk, the number of ids of each piece, and the pieces."""
        if not len(chunk.data):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), textarrays.words(chunk)
        low, found, whole = self.pieces(chunk)
        # A word that is encoded whole keeps its case, since not all letters fall to one lower-case letter.
        hashes = textarrays.word_hashes(low, found) ^ whole.astype(np.uint64)
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _MAX_KNOWN:
            self._forget()
        place = np.searchsorted(self.known, different)
        new = np.ones(len(different), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != different
        text, encoded = chunk.data.tobytes(), []
        lower = low.data.tobytes()
        for i in first[new]:
            a, b = found.starts[i], found.ends[i]
            encoded.append(self._encode((text if whole[i] else lower)[a:b], whole[i]))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((x for e in encoded for x in e), np.uint32, int(sizes.sum()))])
        self.known = np.insert(self.known, place[new], different[new])
        self.start = np.insert(self.start, place[new], starts)
        self.size = np.insert(self.size, place[new], sizes)
        at = np.searchsorted(self.known, different)[which]
        size = self.size[at]
        ahead = np.cumsum(size) - size
        return self.ids[np.repeat(self.start[at] - ahead, size) + np.arange(size.sum())], size, found


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Which of the rising ``places`` (the first is 0) to cut at, so that no window is longer than
    ``length`` and padding plus penalties are least. The last place is always cut.

    With the least cost ``f(j)`` of cutting at ``j``, ``f(j) = length - places[j] + penalties[j] +
    min(f(i) + places[i])`` over all ``i`` within reach; the minimum leads the queue.
    """
    where, price = places.tolist(), penalties.tolist()
    before = [0] * len(where)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for j in range(1, len(where)):
        at = where[j]
        while queue[0][1] < at - length:
            queue.popleft()
        least, _, before[j] = queue[0]
        value = least + length + price[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(j)
        j = before[j]
    return [0, *reversed(cuts)]


def _possible_cuts(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and penalties: text ends, sentence ends, and steps within what is still too long."""
    places = np.union1d(np.append(ends, 0), sentences)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > LONGEST_STEP)
    steps = [np.arange(places[i] + LONGEST_STEP, places[i + 1], LONGEST_STEP) for i in wide]
    penalties = np.full(len(places), SENTENCE_PENALTY)
    penalties[np.searchsorted(places, ends)] = 0
    if steps:
        steps = np.concatenate(steps)
        at = np.searchsorted(places, steps)
        places, penalties = np.insert(places, at, steps), np.insert(penalties, at, WORD_PENALTY)
    return places, penalties


def _sentence_ends(chunk: textarrays.Chunk, found: textarrays.Words) -> np.ndarray:
    """Numbers of the pieces after which a sentence or line ends."""
    if not len(found.starts):
        return found.starts
    last = chunk.data[found.ends - 1]
    stop = (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
    lines = np.concatenate([[0], np.cumsum(chunk.data == 10)])
    stop[:-1] &= found.ends[:-1] < found.starts[1:]
    stop[:-1] |= lines[found.starts[1:]] > lines[found.ends[:-1]]
    return np.flatnonzero(stop)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all texts into sequences of at most ``length`` ids; one row per piece of a text in a sequence.

    Columns: the id; ``start`` and ``length`` of the piece among the text's ids;
    ``ids``; ``doc_tokens``, the text's number of ids with the end id;
    ``sequence_id``; and ``offset`` in the sequence. Each task packs its own
    texts in their order and carries the last, unfilled window on to its next
    texts, so only the last sequence of a task may be short. A null or empty
    text is one end id; repeated rows are packed as often as they occur.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {id_type}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    )
    fields = tables.arrow_schema(schema)

    def run(batches):
        encoder = WordEncoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        none = np.zeros(0, np.int64)
        # What the last window left over: ids, places where a sentence ends, and for each text its id, begin, size and total.
        ids, stops, owners, begun, sizes, totals = none.astype(np.uint32), none, [], none, none, none

        def windows(last: bool):
            nonlocal ids, stops, owners, begun, sizes, totals, sequence
            if not len(ids):
                return
            ends = np.cumsum(sizes)
            places, penalties = _possible_cuts(ends, stops)
            cuts = places[best_cuts(places, penalties, length)]
            kept = len(cuts) if last else len(cuts) - 1
            bounds = np.concatenate([[0], ends])
            done = cuts[kept - 1]
            points = np.union1d(cuts[:kept], bounds[bounds < done])
            begin, size = points[:-1], np.diff(points)
            text = np.searchsorted(bounds, begin, side="right") - 1
            window = np.searchsorted(cuts, begin, side="right") - 1
            if len(begin):
                columns = {
                    id_column: pa.array([owners[t] for t in text], type=fields.field(0).type),
                    "start": begun[text] + begin - bounds[text],
                    "length": size,
                    "ids": pa.ListArray.from_arrays(points.astype(np.int32), ids[:done].astype(np.int32)),
                    "doc_tokens": totals[text],
                    "sequence_id": sequence + window,
                    "offset": begin - cuts[window],
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name]).cast(f.type) for f in fields], schema=fields
                )
            sequence += kept - 1
            t = int(np.searchsorted(bounds, done, side="right")) - 1
            ids, stops = ids[done:], stops[stops > done] - done
            begun, sizes, totals, owners = begun[t:].copy(), sizes[t:].copy(), totals[t:], owners[t:]
            if len(sizes):
                begun[0] += done - bounds[t]
                sizes[0] -= done - bounds[t]

        for batch in batches:
            for chunk in textarrays.chunks(batch.column(1), 1 << 20):
                new, per_piece, found = encoder(chunk)
                after = np.concatenate([[0], np.cumsum(per_piece)])
                text_ends = after[found.first[1:]]
                number = np.arange(1, len(text_ends) + 1)
                sentence = _sentence_ends(chunk, found)
                stop = after[sentence + 1] + np.searchsorted(found.first, sentence, side="right") - 1
                counts = np.diff(np.concatenate([[0], text_ends])) + 1
                stops = np.concatenate([stops, stop + len(ids)])
                ids = np.concatenate([ids, np.insert(new, text_ends, end_id)])
                owners = owners + batch.column(0)[chunk.rows].to_pylist()
                begun = np.concatenate([begun, np.zeros(len(number), np.int64)])
                sizes, totals = np.concatenate([sizes, counts]), np.concatenate([totals, counts])
                yield from windows(last=False)
        yield from windows(last=True)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def _checksum(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32`` (ids as little-endian unsigned 32-bit numbers) in place of ``ids``."""
    names = [n if n != "ids" else "ids_crc32" for n in packed.columns]
    schema = ", ".join(f"`{n}` long" for n in names)

    def run(batches):
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            data, at = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            at = at - at[0]
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
            columns = [pa.array(sums, pa.int64()) if n == "ids_crc32" else c for n, c in zip(names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return packed.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 ids, with a checksum for the ids of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return _checksum(pack(tables.read(spark, data_dir, "documents"), path))
