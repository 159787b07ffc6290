"""Column helpers for work inside one text: bound values, running totals, match offsets and span lists.

All take time about in proportion to the text, however many matches it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Places in code points (``start``, ``end``) and in bytes of the UTF-8 text (``at``, ``to``), ends exclusive.
PLACE = "start:int,end:int,at:int,to:int"
SPAN = f"struct<{PLACE},kind:string,rank:int,value:string>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], nothing: int) -> Column:
    """Each value combined with all before it, in about log2(n) passes; ``nothing`` leaves a value as it is."""
    def step(done: Column, k: Column) -> Column:
        shift = F.pow(F.lit(2), k).cast("int")
        before = F.concat(F.array_repeat(F.lit(nothing), shift), F.slice(done, F.lit(1), F.size(done) - shift))
        return F.zip_with(done, before, lambda a, b: combine(a, b))

    def passes(first: Column) -> Column:
        return F.when(F.size(first) > 1, F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(first) - 1)) - 1), first, step)).otherwise(first)
    return bind(values, passes)


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All leftmost, non-overlapping matches as spans.

    The matched strings and the pieces between them alternate in the text, so
    their running lengths give every offset.  The pieces are only cut for
    texts that match at all.
    """
    nothing = F.expr(f"cast(array() as array<{SPAN}>)")

    def located(found: Column) -> Column:
        def ends(length: Callable[[Column], Column]) -> Column:
            pieces = F.zip_with(found, F.slice(F.split(text, pattern), F.lit(1), F.size(found)), lambda value, gap: length(value) + length(gap))
            return running(pieces, lambda a, b: a + b, 0)

        def spans(places: Column) -> Column:
            return F.transform(found, lambda value, i: F.struct(
                (places["chars"][i] - F.length(value)).alias("start"), places["chars"][i].alias("end"),
                (places["bytes"][i] - F.octet_length(value)).alias("at"), places["bytes"][i].alias("to"),
                F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), value.alias("value")))
        return F.when(F.size(found) > 0, bind(F.struct(ends(F.length).alias("chars"), ends(F.octet_length).alias("bytes")), spans)).otherwise(nothing)

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, ordered by start and then by the kinds' rank, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``, in order of their start.

    Of all spans sorted by start, one overlaps an earlier-starting other if the
    largest end of those lies behind its start, and a later-starting one if the
    next of those begins before its end.
    """
    far = (1 << 31) - 1

    def judged(both: Column) -> Column:
        ends = running(F.transform(both, lambda s: F.when(s["own"], 0).otherwise(s["span"]["end"])), F.greatest, 0)
        begins = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(s["own"], far).otherwise(s["span"]["start"]))), F.least, far))
        return bind(F.struct(ends.alias("ends"), begins.alias("begins")), lambda near: F.transform(
            F.filter(both, lambda s, i: s["own"] & (near["ends"][i] <= s["span"]["start"]) & (near["begins"][i] >= s["span"]["end"])), lambda s: s["span"]))

    def marked(listed: Column, own: bool) -> Column:
        return F.transform(listed, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span")))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bind(F.array_sort(F.concat(marked(spans, True), marked(others, False))), judged)).otherwise(spans)
