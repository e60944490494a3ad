"""Credentials in texts, including those that come in several parts.

Some secrets show themselves: a value assigned to a password-like name, an
access key id, a long run of hexadecimal digits.  Others look like any other
word.  A user name, an opaque value or an endpoint is reported only where
complementary parts stand together: each is a weak candidate, and it counts
only if its scope, the lines around it, also holds a part of another kind
that completes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import text_of
from varlake.llm.spans import matches, named

ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

# Kinds found by themselves, in the order in which equal starts are listed:
# the pattern, the shortest match, and a word without which it can't occur.
KINDS = {
    "assign": (ASSIGNED, 12, r"(?i:passw|secret|token|api_?key)"),
    "access": (r"AKIA[A-Z0-9]+", 18, r"AKIA"),
    "hex": (r"[0-9a-f]{16,}", 16, r"[0-9a-f]{16}"),
}

# Parts that mean little alone.
PARTS = {
    "user": r"(?i:\b(?:user(?:name)?|login|client_?id|account)\b)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}",
    "opaque": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{24,}={0,2}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9_.:@/-]+",
}

# Kinds that hold a secret, strong or weak; the others name who or what it opens.
SECRET = ("assign", "hex", "opaque")

# Lines of text that make one scope; parts in neighbouring scopes belong
# together too, so an edge between them doesn't matter.
SCOPE_LINES = 4

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,scope:int>>"


def long_enough(kind: str, shortest: int) -> Callable[[Column], Column]:
    """Whether a match has its kind's least length; for an assignment, that of the value."""
    if kind == "assign":
        return lambda m: F.length(F.regexp_extract(m["found"], ASSIGNED, 1)) >= shortest
    return lambda m: m["end"] - m["start"] >= shortest


def found_spans(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    found = matches(text, pattern, lines=True)
    return F.transform(
        F.filter(found, keep) if keep else found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            F.floor(m["line"] / SCOPE_LINES).cast("int").alias("scope"),
        ),
    )


def base_spans(text: Column) -> Column:
    """Spans of the kinds found by themselves, sorted by start and kind."""
    found = []
    for rank, (kind, (pattern, shortest, needs)) in enumerate(KINDS.items()):
        spans = found_spans(text, pattern, kind, rank, long_enough(kind, shortest))
        found.append(F.when(text.rlike(needs), spans).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*found))


def scopes_since_complement(spans: Column) -> Column:
    """For each span, how many scopes away the last one before it is that completes it.

    A secret is completed by what names its use, and the other way round.
    """

    def add(seen: Column, s: Column) -> Column:
        secret = s["kind"].isin(*SECRET)
        away = F.abs(s["scope"] - F.when(secret, seen["named"]).otherwise(seen["secret"]))
        return F.struct(
            F.when(secret, seen["named"]).otherwise(s["scope"]).alias("named"),
            F.when(secret, s["scope"]).otherwise(seen["secret"]).alias("secret"),
            F.concat(seen["out"], F.array(away)).alias("out"),
        )

    # No scope is near this number.
    nowhere = F.lit(-9)
    start = F.struct(nowhere.alias("named"), nowhere.alias("secret"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(spans, start, add)["out"]


def linked_spans(text: Column, base: Column) -> Column:
    """``base`` and the weak candidates that a part of another kind completes in their scope or the next.

    An opaque value needs a user, an access key id or an endpoint; a user or
    an endpoint needs an opaque value or a secret found by itself.  One pass in
    each direction over all parts in order finds the nearest such part.
    """
    parts = [found_spans(text, p, kind, rank) for rank, (kind, p) in enumerate(PARTS.items(), start=len(KINDS))]

    def complete(spans: Column) -> Column:
        after = F.reverse(scopes_since_complement(F.reverse(spans)))
        away = F.zip_with(scopes_since_complement(spans), after, lambda a, b: F.least(a, b))
        marked = F.zip_with(spans, away, lambda s, n: F.struct(s.alias("span"), n.alias("away")))
        kept = F.filter(marked, lambda m: (m["span"]["rank"] < len(KINDS)) | (m["away"] <= 1))
        return F.transform(kept, lambda m: m["span"])

    return named(F.array_sort(F.concat(base, *parts)), complete)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: the credentials found by themselves, and all of them.

    A null or empty text has none.  Spans of different kinds may overlap.
    """
    text = F.col("_text")
    weak = text.rlike("|".join(f"(?:{p})" for p in (PARTS["user"], PARTS["endpoint"], PARTS["opaque"])))
    rows = docs.withColumn("_text", text_of()).withColumn("base", base_spans(text)).withColumn("_weak", weak)
    spans = F.when(F.col("_weak"), linked_spans(text, F.col("base"))).otherwise(F.col("base"))
    return rows.withColumn("spans", spans).drop("_text", "_weak")


def credentials(docs: DataFrame) -> DataFrame:
    """Credential counts and places for each document.

    One row per row of ``docs``: ``doc_id``, the count of each kind found by
    itself, ``base_sha256`` of their list and ``spans``, the list of all
    credentials as ``kind:start:end``.
    """
    found = with_spans(docs.select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def without_credentials(docs: DataFrame, mask: str = "[credential]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; other texts stay as they are."""

    def cut(text: Column, spans: Column) -> Column:
        def add(seen: Column, span: Column) -> Column:
            gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
            # A span inside the one before it is masked already.
            put = F.when(span["start"] >= seen["at"], F.concat(seen["out"], gap, F.lit(mask))).otherwise(seen["out"])
            return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), put.alias("out"))

        def finish(seen: Column) -> Column:
            return F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))

        return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, finish)

    found = with_spans(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    clean = F.when(F.size("spans") > 0, cut(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(*[(clean if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
