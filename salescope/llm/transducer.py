"""Encode and decode texts with a SentencePiece vocabulary by a weighted transducer.

The transducer is compiled from three parts: the normaliser, which writes spaces
as ``▁`` and puts one before a text; the pieces; and byte pieces for characters
that no piece holds. Composed with an input, a state is a place in the input and
the piece before it, and an arc reads one more piece. In the tropical semiring
the encoding is the shortest path to the end.

For a byte-pair vocabulary an arc costs nothing if merging could have left the
two pieces side by side, and is infinitely long otherwise. Exactly one path of
length 0 remains, and it is what merging pair by pair gives.
"""

from __future__ import annotations

import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from salescope.llm import tables, textarrays

SPACE = "▁"
#: Encoded words, and pairs of pieces, that a task remembers.
_MOST_KNOWN = 1 << 18
_CHUNK_BYTES = 512 << 10


class Transducer(NamedTuple):
    """``pieces``: place in the order of merging by text; ``ids``: id by place; ``beginnings``: all beginnings of
    pieces, each with the place of the piece that it is itself, or -1; ``halves``: places of the two parts that were merged into a piece, or None for a single character;
    ``byte_ids``: id of each byte; ``output``: bytes of each id."""

    pieces: dict[str, int]
    ids: list[int]
    beginnings: dict[str, int]
    halves: dict[int, tuple[int, int] | None]
    byte_ids: list[int]
    output: list[bytes]


def _last_merge(piece: str, pieces: dict[str, int]) -> tuple[int, int] | None:
    """The two parts that merging, earliest piece first and from the left, joins last to make ``piece``; None if it never does."""
    parts = list(piece)
    while len(parts) > 2:
        merged = [pieces.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
        at = min(range(len(merged)), key=merged.__getitem__)
        if merged[at] == 1 << 30:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (pieces[parts[0]], pieces[parts[1]]) if all(p in pieces for p in parts) else None


def compile_transducer(model_path: str) -> Transducer:
    """Compile a byte-pair model with byte fallback."""
    model = SentencePieceProcessor(model_file=model_path)
    n = model.get_piece_size()
    special = {i for i in range(n) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    # Pieces with a higher score are merged sooner.
    ids = sorted((i for i in range(n) if i not in special), key=lambda i: (-model.get_score(i), i))
    texts = {model.id_to_piece(i): place for place, i in enumerate(ids)}
    halves = {i: _last_merge(t, texts) if len(t) > 1 else None for t, i in texts.items()}
    pieces = {t: i for t, i in texts.items() if len(t) == 1 or halves[i]}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    output = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
    for b, i in enumerate(byte_ids):
        output[i] = bytes([b])
    beginnings = {t[:k]: -1 for t in pieces for k in range(1, len(t))} | pieces
    return Transducer(pieces, ids, beginnings, halves, byte_ids, output)


class Encoder:
    """Finds shortest paths. Remembers which pieces may stand side by side."""

    def __init__(self, transducer: Transducer):
        self.t = transducer
        self.names = {i: text for text, i in transducer.pieces.items()}
        self.fits: dict[tuple[int, int], bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces apart.

        Merges are undone, the latest first. If the parts that then meet at the
        seam make a piece that would have been merged sooner than what was
        undone, they would not have stayed apart. Of equal merges the left one
        comes first.
        """
        a, b, undone = left, right, 1 << 30
        while True:
            if self.t.pieces.get(self.names[a] + self.names[b], 1 << 30) < undone:
                return False
            of_a, of_b = self.t.halves[a], self.t.halves[b]
            if of_a and (not of_b or a > b):
                a, undone = of_a[1], a
            elif of_b:
                b, undone = of_b[0], b + 1
            else:
                return True

    def path(self, text: str) -> list[int]:
        """Ids of the shortest path through ``text``, which is normalised."""
        place_of, fits = self.t.beginnings.get, self.fits
        end, dead = len(text), set()
        # Arcs still to try from each state on the path, longest last.
        at, before, taken, waiting = 0, -1, [], []
        while at < end:
            arcs, to = [], at + 1
            place = place_of(text[at])
            if place is None or place < 0:
                arcs.append((to, -1))  # byte pieces never merge
            while place is not None:
                if place >= 0:
                    arcs.append((to, place))
                to += 1
                if to > end:
                    break
                place = place_of(text[at:to])
            waiting.append(arcs)
            while True:
                while not arcs:
                    waiting.pop()
                    arcs = waiting[-1]
                    at, before = taken.pop()[:2]
                    dead.add((at, before))
                arc = arcs.pop()
                if dead and arc in dead:
                    continue
                piece = arc[1]
                if before >= 0 and piece >= 0:
                    pair = (before, piece)
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.may_follow(before, piece)
                    if not fit:
                        continue
                taken.append((at, before, piece))
                at, before = arc
                break
        of_place, ids = self.t.ids, []
        for start, _, piece in taken:
            if piece >= 0:
                ids.append(of_place[piece])
            else:
                ids += [self.t.byte_ids[b] for b in text[start].encode()]
        return ids


def _units(chunk: textarrays.Chunk) -> textarrays.Words:
    """Parts that are encoded alone: spaces with the word after them, and line ends. No piece reaches over their edges."""
    data = chunk.data
    space, line = data == 32, data == 10
    new = line.copy()
    new[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    new[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = True
    starts = np.flatnonzero(new)
    return textarrays.Words(starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, chunk.bounds))


def encode_texts(
    docs: DataFrame, transducer: Transducer, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """``(id, ids)``: the piece ids of every text; none for a null or empty text. Repeated rows stay.

    With ``decode`` a third column, ``decoded``, has the text that the ids stand for, found in the same pass.
    """
    if any(SPACE in t.lstrip(SPACE) or "\n" in t for t in transducer.pieces):
        raise ValueError("pieces that hold a space after a letter, or a line end, are not supported")
    sent = docs.sparkSession.sparkContext.broadcast(tuple(transducer))

    def make():
        encoder = Encoder(Transducer(*sent.value))
        known: dict[int, int] = {}
        store: list[list[int]] = []

        def encode(batch: pa.RecordBatch):
            for chunk in textarrays.chunks(batch.column(1), _CHUNK_BYTES):
                found = _units(chunk)
                hashes = textarrays.span_hashes(textarrays.BYTE_CODES[chunk.data], found.starts, found.ends)
                leading = np.zeros(len(hashes), bool)
                leading[found.first[:-1][np.diff(found.first) > 0]] = True
                hashes ^= leading.astype(np.uint64)
                different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                if len(known) > _MOST_KNOWN:
                    known.clear()
                    store.clear()
                if len(encoder.fits) > _MOST_KNOWN:
                    encoder.fits.clear()
                raw, parts = chunk.data.tobytes(), []
                for h, i in zip(different.tolist(), first):
                    if h not in known:
                        text = raw[found.starts[i] : found.ends[i]].decode("utf-8", "replace").replace(" ", SPACE)
                        known[h] = len(store)
                        store.append(encoder.path(SPACE + text if leading[i] else text))
                    parts.append(store[known[h]])
                sizes = np.fromiter(map(len, parts), np.int64, len(parts))
                starts = np.cumsum(sizes) - sizes
                flat = np.fromiter(chain.from_iterable(parts), np.int32, int(sizes.sum()))
                size = sizes[which]
                after = np.concatenate([[0], np.cumsum(size)])
                ids = flat[np.repeat(starts[which] - after[:-1], size) + np.arange(after[-1])]
                bounds = after[found.first].astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, ids)
                yield {
                    id_column: batch.column(0)[chunk.rows],
                    "ids": lists,
                    "decoded": _decoded(lists, encoder.t.output) if decode else None,
                }

        return encode

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, ids array<int>" + (", decoded string" if decode else "")
    return tables.map_batches(docs.select(id_column, text_column), make, schema)


def _decoded(lists: pa.Array, output: list[bytes]) -> pa.Array:
    """The text of each list of ids; the space that encoding puts before a text is left out."""
    flat, bounds = lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
    joined = (b"".join([output[i] for i in flat[a:b].tolist()]) for a, b in zip(bounds[:-1], bounds[1:]))
    return pa.array([text[1:].decode("utf-8", "replace") for text in joined], pa.string())


def decode_texts(encoded: DataFrame, transducer: Transducer, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that the ids stand for. Null ids give an empty text.

    It takes the place of a column of that name.
    """
    encoded = encoded.drop("decoded")
    sent = encoded.sparkSession.sparkContext.broadcast(tuple(transducer))
    place = encoded.columns.index(ids_column)
    schema = encoded.select("*").schema.add("decoded", "string")

    def run(batches):
        output = Transducer(*sent.value).output
        for batch in batches:
            texts = _decoded(batch.column(place), output)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the checksum of the text that they decode to."""
    transducer = compile_transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(tables.read(spark, data_dir, "documents"), transducer, decode=True)
    return encoded.selectExpr("doc_id", "size(ids) AS n_ids", "ids", "crc32(decoded) AS decoded_crc32")
