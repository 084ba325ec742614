"""Column expressions that find and describe stretches of text, as code point positions.

Arrays grow by copying in Spark. Running totals over n matches are therefore built in runs of about
the square root of n and joined, so that texts with very many matches take little more time than
their length asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"
CONTEXT_CHARS = 48
BLOCK_CHARS = 2_048


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def total(a: Column, b: Column) -> Column:
    return a + b


def highest(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The merge of each number with all numbers before it, in an array of integers from 0 up.

    ``merge`` is a sum or a maximum: any rule that may be applied run by run, with 0 as its start.
    """
    def fold(run: Column, first: Column) -> Column:
        def add(state: Column, value: Column) -> Column:
            at = merge(F.element_at(state, -1), value)
            return F.concat(state, F.array(at))

        return F.slice(F.aggregate(run, F.array(first), add), 2, F.size(run))

    def by_runs(own: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(own))).cast("int")
        return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.slice(own, i * width + 1, width))

    return let(values, lambda own: F.when(F.size(own) == 0, own).otherwise(let(by_runs(own), lambda runs: let(
        fold(F.transform(runs, lambda run: F.aggregate(run, F.lit(0), merge)), F.lit(0)),
        lambda ends: F.flatten(F.transform(runs, lambda run, i: fold(run, F.when(i == 0, 0).otherwise(F.get(ends, i - 1)))))))))


def find_spans(text: Column, kind: str, rank: int, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order, as an array of ``SPAN``.

    The text between the matches gives their positions, and up to ``CONTEXT_CHARS`` of it is
    kept as ``before``. ``rank`` orders kinds that start at one place. Patterns should read
    long runs possessively (``++``), so that texts of any length take linear time.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def size(part: Column) -> Column:
        return F.coalesce(F.length(part["value"]), F.lit(0))

    def span(part: Column, end: Column) -> Column:
        return F.struct((end - size(part)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"))

    spans = let(parts, lambda own: F.zip_with(own, running(
        F.transform(own, lambda part: F.length(part["gap"]) + size(part)), total), span))
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["value"].isNotNull())).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, by start."""
    def marked(own: Column, kept: bool) -> Column:
        return F.transform(own, lambda s: F.struct(s["start"].alias("start"), F.lit(kept).alias("kept"), s.alias("span")))

    def keep(every: Column) -> Column:
        ends = running(F.transform(every, lambda m: F.when(m["kept"], 0).otherwise(m["span"]["end"])), highest)
        # Distances from a place behind all spans turn the next start into a maximum, too.
        behind = F.lit((1 << 31) - 1)
        starts = F.reverse(running(F.reverse(F.transform(
            every, lambda m: F.when(m["kept"], 0).otherwise(behind - m["span"]["start"]))), highest))
        free = F.zip_with(every, F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda m, o: F.when(
            m["kept"] & (o["end"] <= m["start"]) & (behind - o["start"] >= m["span"]["end"]), m["span"]))
        return F.filter(free, lambda s: s.isNotNull())

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(
        let(F.array_sort(F.concat(marked(others, False), marked(spans, True))), keep))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then rank, joined by commas."""
    keys = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keys), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    def replaced(every: Column, ends: Column, blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK_CHARS).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * BLOCK_CHARS + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            before = F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
            return F.when(span["start"] >= before, F.concat(
                between(before, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

        return F.concat(F.array_join(F.transform(every, piece), ""), between(F.get(ends, F.size(ends) - 1), F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(let(F.array_sort(spans), lambda every: let(
        running(F.transform(every, lambda s: s["end"]), highest), lambda ends: let(
            blocks, lambda cut: replaced(every, ends, cut)))))
