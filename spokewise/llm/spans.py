"""Places of regular-expression matches in texts, as column expressions in time linear in the text.

A span is a struct of `start`, `kind` (a number), `end` (exclusive, both in code
points) and the `match`. Strings can't be read at a place without walking to it
from their beginning, so long ones are cut into chunks once and read there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,kind:int,end:bigint,match:string>>"
FOLD_BLOCK = 256
CHUNK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """`join` of 0 and the first 0, 1, 2, ... values of a long array, for instance their sums.

    An array grows by copying, so this is done within blocks, whose values are
    then joined with those of all blocks before them.
    """
    def folds(array: Column) -> Column:
        return F.aggregate(array, F.array(F.lit(0).cast("long")), lambda out, x: F.concat(out, F.array(join(F.element_at(out, -1), x))))

    def joined(within: Column) -> Column:
        before = folds(F.transform(within, lambda w: F.element_at(w, -1)))
        return F.flatten(F.zip_with(within, F.slice(before, 1, F.size(within)), lambda w, add: F.transform(F.slice(w, 1, FOLD_BLOCK), lambda x: join(x, add))))

    blocks = F.sequence(F.lit(0), F.floor(F.size(values) / FOLD_BLOCK).cast("int"))
    return let(F.transform(blocks, lambda b: folds(F.slice(values, b * FOLD_BLOCK + 1, F.lit(FOLD_BLOCK)))), joined)


def spans_of(text: Column, kind: int, pattern: str) -> Column:
    """Leftmost matches of a pattern that don't overlap.

    The lengths of the matches and of the gaps between them give the places,
    which the regular expression functions of SQL don't return.
    """
    def placed(steps: Column) -> Column:
        before = running(F.transform(steps, lambda s: s["gap"] + s["size"]), lambda a, b: a + b)
        return F.zip_with(F.slice(before, 1, F.size(steps)), steps, lambda at, s: F.struct(
            (at + s["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + s["gap"] + s["size"]).alias("end"), s["match"].alias("match")))

    def steps(found: Column) -> Column:
        return F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, match: F.struct(
            F.char_length(gap).cast("long").alias("gap"), F.char_length(match).cast("long").alias("size"), match.alias("match")))

    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    return F.when(text.rlike(pattern), let(let(found, steps), placed)).otherwise(F.array().cast(SPANS))


def apart_from(spans: Column, known: Column) -> Column:
    """Those of some spans, none of which overlap each other, that don't overlap a known one either.

    In order of their starts, the known span that reaches furthest before a span
    and the one right after it decide.
    """
    def chosen(both: Column) -> Column:
        reach = running(F.transform(both, lambda s: F.when(s["known"], s["span"]["end"]).otherwise(0)), F.greatest)
        following = F.concat(F.slice(both, 2, F.size(both)), F.array(F.element_at(both, -1)))
        placed = F.zip_with(F.zip_with(both, reach, lambda s, r: F.struct(s.alias("s"), r.alias("reach"))), following, lambda s, n: F.struct(
            s["s"]["span"].alias("span"), (~s["s"]["known"] & (s["reach"] <= s["s"]["span"]["start"])
                                           & ~(n["known"] & (n["span"]["start"] < s["s"]["span"]["end"]))).alias("free")))
        return F.transform(F.filter(placed, lambda s: s["free"]), lambda s: s["span"])

    def marked(spans: Column, known: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(not known).alias("later"), F.lit(known).alias("known"), s.alias("span")))

    both = F.array_sort(F.concat(marked(spans, False), marked(known, True)))
    return F.when((F.size(spans) == 0) | (F.size(known) == 0), spans).otherwise(let(both, chosen))


def chunks_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def piece(chunks: Column, start: Column, size: Column) -> Column:
    """`size` code points from `start` of a text cut by `chunks_of`."""
    first = F.floor(start / CHUNK)
    inside = F.array_join(F.slice(chunks, (first + 1).cast("int"), (F.floor((start + size) / CHUNK) - first + 1).cast("int")), "")
    return F.substring(inside, (start - first * CHUNK + 1).cast("int"), size.cast("int"))


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by its mark; of overlapping spans, the first gives the mark for all."""
    def gaps(chunks: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        size = F.char_length(text).cast("long")
        begun = F.filter(F.zip_with(F.slice(reach, 1, F.size(spans)), spans, lambda r, s: F.struct(r.alias("reach"), s.alias("span"))),
                         lambda x: (x["reach"] <= x["span"]["start"]))
        parts = F.transform(begun, lambda x: F.concat(piece(chunks, x["reach"], x["span"]["start"] - x["reach"]), mark(x["span"])))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), piece(chunks, last, size - last))

    return F.when(F.size(spans) == 0, text).otherwise(let(chunks_of(text), gaps))


def listed(spans: str, kinds: Sequence[str]) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def number_of(spans: str, kinds: Sequence[str], kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")
