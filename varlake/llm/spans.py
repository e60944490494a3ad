"""Where a pattern matches, from built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str | Column, lines: bool = False) -> Column:
    """Leftmost non-overlapping matches: an array of ``start``, ``end`` and ``found``.

    Splitting at the pattern gives the text between matches, extracting it
    gives the matches; both scan alike, so their lengths add up to the places.
    Positions count characters from 0, the end exclusive.  With ``lines``,
    matches also have the number of the ``line`` they start in.  The pattern
    must not match the empty string.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, regex, F.lit(0))
    between = F.split(text, regex, -1)
    kind = "start:int,end:int,found:string" + ",line:int" * lines

    def breaks(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit("\n"), F.lit("")))

    def place(parts: Column) -> Column:
        def add(seen: Column, part: Column) -> Column:
            start = seen["at"] + F.length(part["gap"])
            end = start + F.length(part["found"])
            line = [(seen["line"] + breaks(part["gap"])).alias("line")] * lines
            one = F.array(F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"), *line))
            after = [(seen["line"] + breaks(part["gap"]) + breaks(part["found"])).alias("line")] * lines
            return F.struct(end.alias("at"), *after, F.concat(seen["out"], one).alias("out"))

        none = F.array().cast(f"array<struct<{kind}>>")
        pairs = F.zip_with(F.slice(between, 1, F.size(parts)), parts, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
        start = F.struct(F.lit(0).alias("at"), *[F.lit(0).alias("line")] * lines, none.alias("out"))
        return F.aggregate(pairs, start, add)["out"]

    return named(found, place)
