"""Main text of web pages, told from the template that pages of a host share.

A site fills a template with content.  Tokens of the template, its elements
and its fixed texts, occur equally often in each page.  So all tokens of a
host's pages are grouped by their occurrence vector, how often they occur in
each page.  Tokens with the same vector form an equivalence class.  A class
that covers nearly all pages and holds elements as well as texts is part of
the template, and its texts lie nested in those elements.  What is left
between the template's tokens are the slots; those outside menus, adverts,
comments and the like hold the page's own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import saved
from varlake.llm.html_blocks import Block, parse

# A template is deduced from this many pages on, and its tokens are in this
# share of them; a host with fewer pages has no template, only page structure.
LEAST_PAGES = 10
COVERAGE = 0.9

# Pages that are copies of each other look like one large template.  Fixed
# text never makes up more of an article than this; beyond, nothing is removed.
MOST_FIXED = 0.5

# Without a declared article, a block with more of its text in links is a menu.
MOST_LINKED = 0.6

# Hosts' templates are broadcast up to this many tokens (8 bytes each), joined beyond.
BROADCAST_TOKENS = 2_000_000


def token(path: str, text: str = "") -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\0{text}") >> 1


def host() -> Column:
    return F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: pages, and a sum over pages that stands for the occurrence vector."""
    for batch in batches:
        seen: dict[tuple[str, int, bool], list[int]] = {}
        for name, page, html in zip(*(c.to_pylist() for c in batch.columns)):
            blocks, paths = parse(html or "")
            found: dict[tuple[int, bool], int] = {(0, False): 1}
            for key in [(token(p), False) for p in paths] + [(token(b.path, b.text), True) for b in blocks]:
                found[key] = found.get(key, 0) + 1
            for (key, fixed), n in found.items():
                entry = seen.setdefault((name, key, fixed), [0, 0])
                entry[0] += 1
                # Sums of 40-bit hashes stay within 64 bits for millions of pages.
                entry[1] += xxhash.xxh3_64_intdigest(f"{page} {n}") >> 24
        rows = [(*k, *v) for k, v in seen.items()]
        columns = list(zip(*rows)) if rows else [()] * 5
        kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds)], names=["host", "token", "is_text", "pages", "vector"]
        )


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``fixed``, the text tokens of its template, for hosts that have any."""
    rows = pages.select(host().alias("host"), F.xxhash64("page_id", "url").alias("page"), "html").where("host != ''")
    counted = rows.mapInArrow(count_tokens, "host string, token bigint, is_text boolean, pages bigint, vector bigint")
    tokens = saved(
        counted.groupBy("host", "token", "is_text").agg(F.sum("pages").alias("pages"), F.try_sum("vector").alias("vector")).where(F.col("pages") >= LEAST_PAGES * COVERAGE)
    )
    sizes = tokens.where("token = 0 and not is_text").select("host", F.col("pages").alias("all_pages")).where(F.col("all_pages") >= LEAST_PAGES)
    classes = (
        tokens.join(sizes, "host")
        .where(F.col("pages") >= COVERAGE * F.col("all_pages"))
        .groupBy("host", "pages", "vector")
        .agg(F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("fixed"), F.count_if(~F.col("is_text")).alias("elements"))
        .where((F.size("fixed") > 0) & (F.col("elements") > 0))
    )
    return classes.groupBy("host").agg(F.flatten(F.collect_list("fixed")).alias("fixed"))


def main_text(blocks: list[Block], fixed: set[int]) -> str:
    """The page's own text: its slots, from the article if the page declares one."""
    best = max((b.main for b in blocks), default=0)
    chosen = [b for b in blocks if b.main == best and (best == 2 or b.linked <= MOST_LINKED)]
    own = [b for b in chosen if token(b.path, b.text) not in fixed] if fixed else chosen
    if sum(len(b.text) for b in own) < (1 - MOST_FIXED) * sum(len(b.text) for b in chosen):
        own = chosen
    return "\n".join(b.text for b in own)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line breaks in page order.  Null and empty
    pages, and pages without an article, give an empty text.  Pages without a
    host in their ``url`` have no template.
    """
    known = saved(templates(pages))
    size = known.agg(F.coalesce(F.sum(F.size("fixed") + 8), F.lit(0))).first()[0]
    rows = pages.select(host().alias("host"), "page_id", "url", "html")
    rows = rows.join(F.broadcast(known) if size <= BROADCAST_TOKENS else known, "host", "left").select("page_id", "url", "html", "fixed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(h or "")[0], set(f or ())) for h, f in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
