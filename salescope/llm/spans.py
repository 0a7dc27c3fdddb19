"""Spans found in texts, and their report as counts, a canonical string and its digest."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spark type of a text's findings.
SPANS = "array<struct<kind:string,start:int,end:int>>"


class Span(NamedTuple):
    """Place of a finding in code points, end exclusive."""

    kind: str
    start: int
    end: int


def added(base: Sequence[Span], more: Iterable[Span]) -> list[Span]:
    """``base`` followed by those of ``more`` that overlap nothing kept before them."""
    kept = list(base)
    for s in more:
        if all(s.end <= k.start or k.end <= s.start for k in kept):
            kept.append(s)
    return kept


def listing(spans: str, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` comma-joined, by start and then by the order of ``kinds``; empty without spans."""
    order = F.array(*[F.lit(k) for k in kinds])
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"]))
    )
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def report(
    found: DataFrame, kinds: Sequence[str], more_kinds: Sequence[str] = (), id_column: str = "doc_id"
) -> DataFrame:
    """One row per text: base findings of each of ``kinds``, their digest, and all findings as a string."""
    return found.select(
        id_column,
        *[F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listing("base", kinds), 256).alias("base_sha256"),
        listing("spans", [*kinds, *more_kinds]).alias("spans"),
    )
