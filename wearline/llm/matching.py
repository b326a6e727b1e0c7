"""Regular-expression matches with their positions and surroundings, from built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 128
_CONTEXT_CHARS = 64


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often the lambdas inside refer to it."""
    return F.transform(F.array(value), lambda item: use(item))[0]


def _prefix_sums(numbers: Column, start: Column) -> Column:
    return F.aggregate(
        numbers,
        F.array(start),
        lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
    )


def running_sums(numbers: Column) -> Column:
    """For each item of a non-empty array, the sum up to and including it.

    Appending copies an array, so the sums are taken in blocks, which keeps a text full of matches affordable.
    """

    def cut(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(items), F.lit(_SUM_BLOCK_SIZE))
        return F.transform(firsts, lambda first: F.slice(items, first, _SUM_BLOCK_SIZE))

    def add(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n),
        )
        starts = F.slice(_prefix_sums(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                starts,
                lambda block, start: F.slice(
                    _prefix_sums(block, start), 2, _SUM_BLOCK_SIZE
                ),
            )
        )

    return bind_once(bind_once(numbers, cut), add)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match nothing.

    Each has its start and exclusive end in code points, its value, and a little of the text before and after it, up
    to the neighbouring matches. Positions come from the lengths of the matches and of the gaps between them.
    """

    def locate(pieces: Column) -> Column:
        values, gaps = pieces["values"], pieces["gaps"]

        def describe(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        strides = F.zip_with(
            gaps,
            values,
            lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)),
        )
        return F.transform(F.slice(running_sums(strides), 1, F.size(values)), describe)

    def split(values: Column) -> Column:
        pieces = F.struct(values.alias("values"), F.split(text, pattern).alias("gaps"))
        return F.when(F.size(values) > 0, bind_once(pieces, locate)).otherwise(
            F.array()
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), split)
