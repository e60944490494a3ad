"""Taking samples out of lake rows, and finding where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def samples_by_folder(loci: DataFrame) -> DataFrame:
    """``assembly``, ``folder`` and ``sample_id``: which partition names which sample."""
    carriers = F.flatten(F.transform("entries", lambda e: F.concat(e["hom"], e["het"])))
    return loci.select("assembly", "folder", F.explode(F.array_distinct(carriers)).alias("sample_id")).distinct()


def without_samples(loci: DataFrame, sample_ids: list[str]) -> DataFrame:
    """Lake rows without the carriers ``sample_ids``.

    An allele that has no carrier left leaves its locus, and a locus without
    alleles disappears.  Ids are compared as exact text.
    """
    gone = F.array(*[F.lit(s) for s in sample_ids]).cast("array<string>")

    def less(e: F.Column) -> F.Column:
        return F.struct(e["ref"].alias("ref"), e["alt"].alias("alt"), *[F.array_except(e[side], gone).alias(side) for side in ("hom", "het")])

    rest = F.filter(F.transform("entries", less), lambda e: (F.size(e["hom"]) > 0) | (F.size(e["het"]) > 0))
    return loci.withColumn("entries", rest).where(F.size("entries") > 0)
