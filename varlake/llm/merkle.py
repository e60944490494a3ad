"""A Merkle manifest: one hash for a whole table, and for each row a witness that it belongs to it.

Rows are the leaves of one tree per group, ordered by id, and the groups' roots
are the leaves of a last tree.  Every two neighbours become one node; a last
one without a neighbour is hashed alone.  A row's witness lists what its hash
has to be joined with, level by level, to arrive at the root.

Witnesses are built while leaves are appended.  A finished subtree waits, with
the partial witnesses of its leaves, for the neighbour of its own size; once
that is complete, each of the two extends the witnesses of the other.  Leaves
are appended in aligned blocks, which tasks work on independently.  The blocks'
roots are then appended in the same way, and their witnesses extend those of
the leaves below them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varlake.llm.common import saved

# What a leaf of a documents table covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# Leaves appended by one task at a time: a whole subtree of so many levels.
BLOCK_LEVELS = 12

# A witness is a text of steps.  ``l`` or ``r`` and a hash: a node to the left
# or right to join with; ``-``: no neighbour.
STEP = r"-|[lr][0-9a-f]{64}"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each preceded by its length in bytes and a colon, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def appended(leaves: list[str], levels: int | None) -> tuple[str, list[str]]:
    """Append leaves one by one; the root of their subtree and a witness for each leaf.

    The subtree has ``levels`` levels, or as many as the leaves need.
    """
    witnesses = [""] * len(leaves)
    # Finished subtrees that wait for a neighbour, larger ones first: level, hash, first leaf.
    waiting: list[tuple[int, str, int]] = []

    def join(end: int) -> None:
        level, right, middle = waiting.pop()
        _, left, start = waiting.pop()
        for i in range(start, middle):
            witnesses[i] += "r" + right
        for i in range(middle, end):
            witnesses[i] += "l" + left
        waiting.append((level + 1, digest(left + right), start))

    for i, leaf in enumerate(leaves):
        waiting.append((0, leaf, i))
        while len(waiting) > 1 and waiting[-1][0] == waiting[-2][0]:
            join(i + 1)
    # No more leaves come: what still waits goes up alone until it meets a neighbour.
    while len(waiting) > 1 or (levels is not None and waiting[0][0] < levels):
        if len(waiting) > 1 and waiting[-1][0] == waiting[-2][0]:
            join(len(leaves))
            continue
        level, node, start = waiting.pop()
        for i in range(start, len(leaves)):
            witnesses[i] += "-"
        waiting.append((level + 1, digest(node), start))
    return waiting[0][1], witnesses


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, from 0, and the ``size`` of that tree.

    Rows are sorted in ranges, which are counted; only one row per range and
    tree is then added up, so that a large tree stays spread over many tasks.
    """
    # The last key parts rows that are alike in all others, so none of them fill one range.
    rows = leaves.withColumn("tie", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("tree", *order, "tie").sortWithinPartitions("tree", *order, "tie").drop("tie")
    ranged = saved(ordered.withColumn("range", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("tree", "range", (before - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
    return ranged.join(offsets, ["tree", "range"]).select(*leaves.columns, (F.col("at") + F.col("offset")).alias("place"), "size")


def with_witnesses(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``row``, ``witness`` and ``root`` of each of the ``nodes`` of several trees.

    ``nodes`` has ``tree``, ``place``, ``size`` (nodes in the tree), ``node``
    (a hash) and ``row``, which is passed on.
    """
    block = F.shiftright("place", BLOCK_LEVELS)

    def append(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        several = rows["size"][0].as_py() > 1 << BLOCK_LEVELS
        root, witnesses = appended(rows["node"].to_pylist(), BLOCK_LEVELS if several else None)
        rows = rows.drop_columns(["node"])
        return rows.append_column("witness", pa.array(witnesses)).append_column("root", pa.array([root] * len(witnesses)))

    kind = nodes.schema["row"].dataType.simpleString()
    columns = nodes.select("tree", "place", "size", "row", "node", block.alias("block"))
    inside = saved(
        columns.groupBy("tree", "block").applyInArrow(
            append, f"tree string, place bigint, size bigint, row {kind}, block bigint, witness string, root string"
        )
    )
    if inside.where(F.col("size") > 1 << BLOCK_LEVELS).isEmpty():
        return inside.select("tree", "place", "row", "witness", "root")
    first = inside.where(F.col("place") == F.shiftleft("block", BLOCK_LEVELS))
    blocks = first.select(
        "tree", F.col("block").alias("place"), (F.shiftright(F.col("size") - 1, BLOCK_LEVELS) + 1).alias("size"),
        F.col("root").alias("node"), F.lit(None).cast("int").alias("row"),
    )
    above = with_witnesses(blocks).select("tree", F.col("place").alias("block"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return inside.join(above, ["tree", "block"]).select(
        "tree", "place", "row", F.concat("witness", "above").alias("witness"), F.col("top").alias("root")
    )


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of a documents table.

    One row per row of ``docs``: ``doc_id``, ``leaf`` (the row's hash over
    ``FIELDS``), ``subroot`` (of all documents of its ``lang``), ``root`` (of
    the table), ``witness``, and the columns named in ``keep``.  Documents are
    ordered by ``doc_id``, null first, and equal ids by their hash; languages
    by their bytes, null first.  An empty table has an empty manifest.
    """
    row = F.struct("doc_id", F.col("leaf"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)])
    # A text for every language, in the same order: null before the empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree")
    hashed = docs.select("doc_id", tree, row_digest(*[F.col(c) for c in FIELDS]).alias("leaf"), *keep)
    leaves = hashed.select("tree", F.col("leaf").alias("node"), row.alias("row"))
    below = with_witnesses(numbered(leaves, ["row.doc_id", "node"]))
    groups = below.where("place = 0").select(F.lit("").alias("tree"), F.col("root").alias("node"), F.struct("tree").alias("row"))
    above = with_witnesses(numbered(groups, ["row.tree"])).select(
        F.col("row.tree").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top")
    )
    return below.join(above, "tree").select(
        "row.doc_id", "row.leaf", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("witness", "above").alias("witness"), *[F.col(f"row.kept_{i}").alias(c) for i, c in enumerate(keep)],
    )


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""

    def up(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        both = F.when(step.startswith("r"), F.concat(node, other)).when(step.startswith("l"), F.concat(other, node))
        return F.sha2(both.otherwise(node), 256)

    return F.aggregate(F.regexp_extract_all(witness, F.lit(STEP), F.lit(0)), leaf, up)


def verified(rows: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Manifest ``rows`` with ``folded_root``, which the column ``leaf`` leads to, and whether it is the ``root``.

    To check documents again later, join their new hashes to the manifest and
    name that column; a changed row leads to another root.
    """
    return rows.withColumn("folded_root", folded(F.col(leaf), F.col("witness"))).withColumn("verified", F.col("folded_root") == F.col("root"))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of the hashes of a witness, in order and without their sides."""
    return F.sha2(F.translate(witness, "lr-", ""), 256)
