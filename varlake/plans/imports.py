"""The import job: VCF lines to one lake per assembly, plus the status log.

Plan, in Spark terms:

1. Scan the lines, keep data lines, split ten fields, type the calls, and
   keep the assemblies of the catalog (all narrow).
2. Group by allele with map-side combining, then by locus (two shuffles on
   data that shrinks at each step).
3. Write the loci once to a staging table partitioned by assembly.  This
   cuts the lineage, and every assembly's lake is then written from its own
   staging folder (partition pruning), so the raw input is parsed and
   aggregated once however many assemblies there are.
4. Each lake is replaced as a whole (static overwrite): no stale bucket
   survives, and a rerun after a failure rewrites a complete lake.
5. The status counts are a separate aggregation over the raw fields and are
   appended to a status folder that must lie outside every lake.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.functions.columns import assembly_of
from varlake.operators.alleles import to_alleles, to_loci
from varlake.operators.calls import in_catalog, to_calls
from varlake.operators.joint_calls import joint_alleles
from varlake.operators.status import import_counts, run_timestamp, stamp
from varlake.sources import fs
from varlake.sources.block_gzip import read_block_gzip
from varlake.sources.lake import publish_staged
from varlake.sources.status import check_status_path, write_status
from varlake.sources.tables import catalog_frame
from varlake.sources.vcf import read_vcf_text, scan_vcf


@dataclass
class ImportResult:
    roots: dict[str, str]
    status_path: str
    update_date: str


def build_loci(lines: DataFrame, assemblies: list[str]) -> DataFrame:
    """Lake rows of every catalog assembly from ``(file_path, line)`` rows."""
    calls = in_catalog(to_calls(scan_vcf(lines)), assemblies)
    return to_loci(to_alleles(calls))


def log_status(
    spark: SparkSession, lines: DataFrame, roots: dict[str, str], status_path: str, now: str | None = None
) -> str:
    """Count the raw input of every assembly, append the status rows and return their time."""
    check_status_path(spark, status_path, list(roots.values()))
    raw = scan_vcf(lines).withColumn("assembly", assembly_of("file_path"))
    counts = import_counts(raw.where(F.col("assembly").isin(sorted(roots))), catalog_frame(spark, roots))
    update_date = now or run_timestamp()
    write_status(stamp(counts, update_date), status_path)
    return update_date


def import_landing(
    spark: SparkSession, landing: str, roots: dict[str, str], status_path: str, staging_dir: str, now: str | None = None
) -> ImportResult:
    """Import the files ``<landing>/<sample>/<assembly>/*`` of each assembly of ``roots``, and no others.

    An assembly without such files gets an empty lake.
    """
    globs = [fs.join(landing, "*", assembly) for assembly in sorted(roots)]
    return import_files(spark, [g for g in globs if fs.matches(spark, g)], roots, status_path, staging_dir, now)


def import_files(
    spark: SparkSession, path: str | list[str], roots: dict[str, str], status_path: str, staging_dir: str, now: str | None = None
) -> ImportResult:
    """As ``import_vcfs``, from VCF files: ``path`` is a file, a folder, a glob or a list of them, plain or gzip."""
    return import_vcfs(spark, read_vcf_text(spark, path), roots, status_path, staging_dir, now)


def import_joint_files(spark: SparkSession, paths: list[str], roots: dict[str, str], staging_dir: str) -> None:
    """Import block-compressed files ``.../<assembly>/<file>`` of many samples each, replacing the lakes ``roots``.

    Samples carry an allele only if their genotype says so (see ``joint_alleles``).
    """
    loci = to_loci(in_catalog(joint_alleles(read_block_gzip(spark, paths)), sorted(roots)))
    loci.write.mode("overwrite").partitionBy("assembly").parquet(staging_dir)
    publish_staged(spark, staging_dir, roots, whole=True)


def import_vcfs(
    spark: SparkSession,
    lines: DataFrame,
    roots: dict[str, str],
    status_path: str,
    staging_dir: str,
    now: str | None = None,
) -> ImportResult:
    """Import ``lines`` into the lakes ``{assembly: root}`` and log the status.

    ``staging_dir`` is a fresh folder in shared storage for the intermediate
    loci table.  ``now`` fixes ``update_date`` (otherwise the current time).
    """
    check_status_path(spark, status_path, list(roots.values()))
    assemblies = sorted(roots)
    loci = build_loci(lines, assemblies)
    loci.write.mode("overwrite").partitionBy("assembly").parquet(staging_dir)
    publish_staged(spark, staging_dir, roots, whole=True)

    update_date = log_status(spark, lines, roots, status_path, now)
    return ImportResult(roots=dict(roots), status_path=status_path, update_date=update_date)
