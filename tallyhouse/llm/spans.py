"""Finding and rewriting stretches of text with built-in functions only, in time that is about linear in the text.

A span is a struct of ``start`` and ``end`` in code points, ``byte_start`` and ``byte_end`` in UTF-8, and its
``value``. Ends are exclusive. Texts are cut by bytes, since cutting by code points rescans them from their start.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if the body uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_match_spans(text: Column, pattern: str) -> Column:
    """The spans of the pattern's leftmost matches that don't overlap. It must not match the empty string."""

    def ends(cut: Column, measure: Callable[[Column], Column]) -> Column:
        steps = F.transform(
            cut["found"],
            lambda value, place: measure(cut["gaps"][place]) + measure(value),
        )
        return _prefix_scan(steps, operator.add)

    def spans(cut: Column) -> Column:
        places = F.arrays_zip(
            ends(cut, F.length).alias("end"),
            ends(cut, F.octet_length).alias("byte_end"),
        )
        return F.zip_with(
            cut["found"],
            places,
            lambda value, place: F.struct(
                (place["end"] - F.length(value)).alias("start"),
                place["end"].alias("end"),
                (place["byte_end"] - F.octet_length(value)).alias("byte_start"),
                place["byte_end"].alias("byte_end"),
                value.alias("value"),
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(found.alias("found"), F.split(text, pattern).alias("gaps")), spans
    )


def extract_contexts(text: Column, spans: Column, reach: int) -> Column:
    """For each span, the text within ``reach`` bytes on either side, less any word that this limit cuts through."""

    def around(raw: Column, span: Column) -> Column:
        start, end = span["byte_start"], span["byte_end"]
        before = _slice_bytes(raw, F.greatest(start - reach, F.lit(0)), start)
        after = _slice_bytes(raw, end, end + reach)
        return F.concat_ws(
            " ",
            F.when(start > reach, F.regexp_replace(before, r"^\S++", "")).otherwise(
                before
            ),
            F.when(
                end + reach < F.length(raw),
                F.regexp_replace(after, r"(?<!\S)\S++\z", ""),
            ).otherwise(after),
        )

    return let(
        text.cast("binary"),
        lambda raw: F.transform(spans, lambda span: around(raw, span)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement``. Spans that overlap all give way to the first and longest one's."""

    def sortable(span: Column) -> Column:
        return F.struct(
            span["byte_start"].alias("start"),
            (-span["byte_end"]).alias("longest_first"),
            span["replacement"].alias("replacement"),
        )

    def with_reach(ordered: Column) -> Column:
        reach = _prefix_scan(
            F.transform(ordered, lambda span: -span["longest_first"]), F.greatest
        )
        return F.struct(
            ordered.alias("spans"),
            F.array_prepend(reach, 0).alias("done"),
            text.cast("binary").alias("raw"),
        )

    def assembled(work: Column) -> Column:
        def up_to(span: Column, place: Column) -> Column:
            done = work["done"][place]
            return F.when(
                span["start"] >= done,
                F.concat(
                    _slice_bytes(work["raw"], done, span["start"]), span["replacement"]
                ),
            )

        rest = _slice_bytes(
            work["raw"], F.element_at(work["done"], -1), F.length(work["raw"])
        )
        return F.concat(F.array_join(F.transform(work["spans"], up_to), ""), rest)

    changed = let(
        let(F.sort_array(F.transform(spans, sortable)), with_reach), assembled
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def _slice_bytes(raw: Column, start: Column, end: Column) -> Column:
    return F.substring(raw, start + 1, end - start).cast("string")


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Each non-negative number combined with all before it, in steps that double the distance covered."""

    def step(done: Column, power: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            done,
            lambda own, place: combine(
                own, F.coalesce(F.get(done, place - distance), F.lit(0))
            ),
        )

    return let(
        numbers,
        lambda own: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(own) + 1).cast("int")), own, step
        ),
    )
