"""Tell the language of texts by the nearest of several centroids per language.

A text is a vector of the byte trigrams of its words, weighted by TF-IDF and
normalised. Trigrams are told apart exactly, so texts in another script have
nothing in common with a centroid however long they are. The labelled texts of
a language are clustered, since one language has several kinds of text. A text
gets the language of the centroid with the greatest cosine, and is rejected if
that is much less than what labelled texts of its length reach that the
centroids were not learned from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables, textarrays
from salescope.session import materialize

UNKNOWN = "und"
_TEXTS_AT_ONCE = 512
#: Part of the usual cosine that even short or mixed texts in the labelled languages reach, and others do not.
LEAST_SHARE = 0.1
#: One text in so many of the labelled sample shows what cosines texts reach that were not learned from.
_MEASURED = 4
#: Beginnings of the measured texts, in characters, which show what short texts reach.
_CUTS = [1 << k for k in range(2, 13)]

#: Lower-cased letters and bytes beyond ASCII; everything else is a space.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Trigrams(NamedTuple):
    """The different trigrams of some texts, text by text, how often each occurs, and where each text begins
    (one more at the end)."""

    codes: np.ndarray
    counts: np.ndarray
    first: np.ndarray


class Centroids(NamedTuple):
    """``codes``: the trigrams of the labelled texts, rising; ``idf`` by trigram, the last for all others;
    ``vectors``: trigram x centroid, each centroid of unit length; ``names``: each one's language; ``least``:
    cosine below which a text is too far from every centroid, by the binary digits of its number of trigrams."""

    codes: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    names: np.ndarray
    least: np.ndarray


def trigrams(chunk: textarrays.Chunk) -> Trigrams:
    """Trigrams within one text that are not just white space."""
    n = len(chunk.bounds) - 1
    data = _LETTERS[chunk.data].astype(np.int64)
    if len(data) < 3:
        none = np.zeros(0, np.int64)
        return Trigrams(none, none, np.zeros(n + 1, np.int64))
    keep = (data[1:-1] != 32) | ((data[:-2] != 32) & (data[2:] != 32))
    for edge in chunk.bounds[1:-1]:
        keep[max(edge - 2, 0) : edge] = False
    text = np.repeat(np.arange(n, dtype=np.int64) << 24, np.diff(chunk.bounds))[:-2]
    found, counts = np.unique((text | data[:-2] << 16 | data[1:-1] << 8 | data[2:])[keep], return_counts=True)
    return Trigrams(found & 0xFFFFFF, counts, np.searchsorted(found, np.arange(n + 1, dtype=np.int64) << 24))


def _parts(texts: pa.Array):
    """Yield ``(rows, chunk)`` for a few hundred texts at a time."""
    for at in range(0, len(texts), _TEXTS_AT_ONCE):
        for chunk in textarrays.chunks(texts[at : at + _TEXTS_AT_ONCE]):
            yield slice(at + chunk.rows.start, at + chunk.rows.stop), chunk


def _vectors(found: Trigrams, codes: np.ndarray, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """TF-IDF vectors of unit length: for every text the places of its trigrams in ``codes``, and their values.

    Trigrams that are not in ``codes`` count for the length only.
    """
    place = np.searchsorted(codes, found.codes)
    known = np.append(codes, -1)[place] == found.codes
    values = np.sqrt(found.counts) * idf[np.where(known, place, len(codes))]
    rows = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        x, own = values[a:b], known[a:b]
        rows.append((place[a:b][own], (x[own] / max(np.sqrt(x @ x), 1e-9)).astype(np.float32)))
    return rows


def _cosines(rows: list[tuple[np.ndarray, np.ndarray]], vectors: np.ndarray) -> np.ndarray:
    """Text x centroid."""
    return np.array([x @ vectors[place] for place, x in rows], np.float32).reshape(-1, vectors.shape[1])


def _mean(rows: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The direction of the mean of the texts, as one column."""
    places, values = (np.concatenate(x) for x in zip(*rows))
    total = np.bincount(places, values, size)
    return (total / max(np.linalg.norm(total), 1e-9)).astype(np.float32)[:, None]


def _clusters(rows: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit length: start far apart, then alternate assignment and mean."""
    centres = _mean(rows[:1], size)
    while centres.shape[1] < min(k, len(rows)):
        farthest = int(_cosines(rows, centres).max(axis=1).argmin())
        centres = np.concatenate([centres, _mean([rows[farthest]], size)], axis=1)
    nearest = None
    for _ in range(rounds):
        before, nearest = nearest, _cosines(rows, centres).argmax(axis=1)
        if before is not None and (before == nearest).all():
            break
        for i in set(nearest.tolist()):
            centres[:, i : i + 1] = _mean([rows[j] for j in np.flatnonzero(nearest == i)], size)
    return centres


def _digits(found: Trigrams) -> np.ndarray:
    """Binary digits of every text's number of different trigrams."""
    return np.frexp(np.diff(found.first))[1]


def _least_cosines(digits: np.ndarray, cosines: np.ndarray, share: float) -> np.ndarray:
    """By the binary digits of the number of trigrams: ``share`` of the median cosine, never less for longer texts."""
    least = np.zeros(33)
    for d in range(1, len(least)):
        own = cosines[digits == d]
        least[d] = max(least[d - 1], share * float(np.median(own)) if len(own) else 0.0)
    return least


def _joined(codes: list[bytes], counts: list[bytes]) -> Trigrams:
    first = np.cumsum([0, *(len(c) // 4 for c in codes)])
    return Trigrams(*(np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (codes, counts)), first)


def fit(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_rows: int = 3000,
    clusters: int = 4,
    least_share: float = LEAST_SHARE,
) -> Centroids:
    """Learn centroids from texts with a known language.

    The fit uses about ``sample_rows`` texts, shared evenly among the languages
    and chosen by a hash of the id; rows without text or language are left out.
    A quarter of them is not learned from but measured, whole and cut short: a
    text is rejected if its cosine is below ``least_share`` of the median of
    measured texts with about as many trigrams.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language_column).count().limit(sample_rows).collect()}
    if not sizes:
        none = np.zeros(0, np.int64)
        return Centroids(none, np.ones(1), np.zeros((0, 0), np.float32), np.array([], object), np.zeros(33))
    share = max(1, sample_rows // len(sizes))
    rank = F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit("language sample")), F.lit(1 << 30))
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen |= (F.col(language_column) == name) & (rank < int(min(1.0, share / size) * (1 << 30)))

    measured = F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit("measured")), F.lit(_MEASURED)) == 0
    sample = known.where(chosen).select(F.col(language_column).alias("name"), F.col(text_column).alias("text"), measured.alias("measured"))
    sample = materialize(sample.limit(4 * sample_rows), "language_sample")
    # A language whose few texts would all be measured is learned from them.
    learnable = [r[0] for r in sample.where("NOT measured").select("name").distinct().collect()]

    def make():
        def count(batch: pa.RecordBatch):
            for rows, chunk in _parts(batch.column(1)):
                found = trigrams(chunk)
                codes, counts = (
                    [x[a:b].astype(np.int32).tobytes() for a, b in zip(found.first[:-1], found.first[1:])]
                    for x in (found.codes, found.counts)
                )
                yield {"name": batch.column(0)[rows], "codes": codes, "counts": counts}

        return count

    learned = sample.where(~F.col("measured") | ~F.col("name").isin(learnable)).select("name", "text")
    rows = tables.map_batches(learned, make, "name string, codes binary, counts binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["name"], r["codes"], r["counts"]))
    found = _joined([r["codes"] for r in rows], [r["counts"] for r in rows])
    names = [r["name"] for r in rows]
    del rows
    codes, holders = np.unique(found.codes, return_counts=True)
    idf = np.log((1 + len(names)) / (1 + np.append(holders, 0))) + 1
    x = _vectors(found, codes, idf)
    del found
    parts = {n: _clusters([v for v, own in zip(x, names) if own == n], len(codes), clusters) for n in sorted(set(names))}
    vectors = np.concatenate([np.zeros((len(codes), 0), np.float32), *parts.values()], axis=1)
    owners = np.array([name for name, part in parts.items() for _ in range(part.shape[1])], dtype=object)
    model = Centroids(codes, idf, vectors, owners, np.zeros(33))

    def compare():
        def measure(batch: pa.RecordBatch):
            for cut in (0, *_CUTS):
                for _, chunk in _parts(pc.utf8_slice_codeunits(batch.column(0), 0, cut) if cut else batch.column(0)):
                    found = trigrams(chunk)
                    cosines = _cosines(_vectors(found, model.codes, model.idf), model.vectors).max(axis=1)
                    yield {"digits": _digits(found), "cosine": cosines.astype(np.float64)}

        return measure

    if not len(owners):
        return model
    reached = tables.map_batches(sample.where("measured").select("text"), compare, "digits int, cosine double").toArrow()
    digits, cosines = (reached[c].to_numpy() for c in ("digits", "cosine"))
    return model._replace(least=_least_cosines(digits, cosines, least_share))


def _recognise(model: Centroids, texts: pa.Array):
    """Yield ``(rows, centroid, cosine, has a letter, is far)`` for a few hundred texts at a time."""
    for rows, chunk in _parts(texts):
        found, part = trigrams(chunk), texts[rows]
        some = len(model.names) > 0
        cosine = _cosines(_vectors(found, model.codes, model.idf), model.vectors) if some else np.zeros((len(part), 1))
        best, score = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)
        data = _LETTERS[chunk.data]
        before = np.append(0, np.cumsum((data > 32) & (data < 128)))[chunk.bounds]
        letter = np.diff(before) > 0
        for i in np.flatnonzero(~letter):
            letter[i] = any(c.isalpha() for c in part[i].as_py() or "")
        yield rows, best, score, letter & some, score < model.least[_digits(found)]


def identify(docs: DataFrame, model: Centroids, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every text: ``(id, lang_pred, score, rejected)``.

    ``score`` is the cosine to the nearest centroid, 0 to 1. A text that is null
    or has no letter is ``und`` with score 0. ``rejected`` marks these and texts
    that are far from every centroid. Of equally near languages the first by
    name counts. Only the text is looked at; repeated rows stay.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def make():
        def nearest(batch: pa.RecordBatch):
            for rows, best, score, letter, far in _recognise(model, batch.column(1)):
                yield {
                    id_column: batch.column(0)[rows],
                    "lang_pred": [model.names[b] if ok else UNKNOWN for b, ok in zip(best, letter)],
                    "score": np.where(letter, score, 0.0).astype(np.float64),
                    "rejected": ~letter | far,
                }

        return nearest

    return tables.map_batches(
        docs.select(id_column, text_column),
        make,
        f"`{id_column}` {id_type}, lang_pred string, score double, rejected boolean",
    )


def keep_recognised(docs: DataFrame, model: Centroids, text_column: str = "text") -> DataFrame:
    """``docs`` without the texts that ``identify`` rejects."""
    place = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for rows, _, _, letter, far in _recognise(model, batch.column(place)):
                keep[rows] = letter & ~far
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_column: str = "doc_id"):
    """True for the quarter of the documents that is never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = tables.read(spark, data_dir, "documents")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
