"""Spans found in texts, in code points with the end exclusive, and their digests."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind string, start int, end int, added boolean>>"
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])
)


class Span(NamedTuple):
    """A finding; ``added`` tells those beyond the plain patterns."""

    kind: str
    start: int
    end: int
    added: bool = False


def find_spans(find: Callable[[str], list[Span]], hint: str, column: pa.Array) -> pa.Array:
    """Runs ``find`` on each text that matches the pattern ``hint``; the others have no span.

    ``hint`` is a linear-time pattern that every text with a span matches, so
    most texts never become Python strings.  A null text counts as empty.
    """
    likely = pc.fill_null(pc.match_substring_regex(column, hint), False).to_pylist()
    return pa.array(
        [
            [span._asdict() for span in find(text.as_py())] if wanted else []
            for text, wanted in zip(column, likely)
        ],
        SPANS_ARROW,
    )


def covered(length: int, spans: Iterable[Span]) -> bytearray:
    """One byte per character of a text, 1 inside any of the spans."""
    taken = bytearray(length)
    for span in spans:
        taken[span.start : span.end] = b"\1" * (span.end - span.start)
    return taken


def touches(taken: bytearray, start: int, end: int) -> bool:
    """Whether a place meets a span that ``covered`` marked."""
    return taken.find(1, start, end) >= 0


def span_list(spans: str, *, plain: bool = False) -> Column:
    """The spans, or those of the plain patterns only, as ``kind:start:end`` joined by commas in their order."""
    wanted = F.filter(F.col(spans), lambda s: ~s["added"]) if plain else F.col(spans)
    return F.array_join(
        F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def plain_count(spans: str, kind: str) -> Column:
    """How many spans of a kind the plain patterns found."""
    return F.size(F.filter(F.col(spans), lambda s: (s["kind"] == kind) & ~s["added"])).cast("long")
