"""Jobs over a folder of input tables, each returning a DataFrame.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the
Parquet tables ``vcf_lines``, ``vcf_files``, ``requests`` and
``assemblies``.  Lookup jobs work on the lakes built from ``vcf_lines``
(see ``varlake.plans.lakes``), importing them first when needed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.functions.columns import assembly_of
from varlake.operators import association, frequency, homozygosity, layout, quality
from varlake.operators import status as status_ops
from varlake.operators.alleles import to_alleles
from varlake.operators.calls import CALL_COLUMNS, in_catalog, to_calls
from varlake.plans import lakes as L
from varlake.plans.imports import log_status
from varlake.schema import DEFAULT_LIMIT, QUARANTINE
from varlake.sources import fs
from varlake.sources.lake import read_lakes
from varlake.sources.status import read_status
from varlake.sources.tables import load_catalog, read_table
from varlake.sources.vcf import scan_vcf
from varlake.sources.vcf_export import write_vcf

# Default lookups: the densest region of the data, on hg38.
DEFAULT_ASSEMBLY = "hg38"
DEFAULT_CHROM = "6"
DEFAULT_POS = 32417223
DEFAULT_LO = 31500000
DEFAULT_HI = 33500000

# Samples withdrawn by default: the control that a tenth of all lines belong to, and an ordinary one.
WITHDRAWN = ("VXREF0001", "VX0000002")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vcf_lines")


def _assemblies(spark: SparkSession, tables_dir: str) -> list[str]:
    return sorted(load_catalog(read_table(spark, tables_dir, "assemblies")))


def vcf_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every VCF data line as ten named text columns, tagged with its file."""
    return scan_vcf(_lines(spark, tables_dir))


def call_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line as a typed call: sample, assembly, locus, alleles, hom flag."""
    return to_calls(vcf_scan(spark, tables_dir)).select(*CALL_COLUMNS)


def catalog_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls of the assemblies listed in the catalog; other folders are not imported."""
    return in_catalog(call_table(spark, tables_dir), _assemblies(spark, tables_dir))


def allele_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every allele with its sorted hom and het carriers: the flat form of the lake."""
    return to_alleles(catalog_calls(spark, tables_dir)).select(
        "assembly", "chrom", "pos", "ref", "alt", "hom", "het"
    )


def import_vcf_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import (replacing every lake and logging status); return the lakes."""
    result = L.run_import(spark, tables_dir)
    return read_lakes(spark, result.roots)


def import_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the input of an import and log it, leaving the lakes alone; return the rows logged."""
    path = L.status_path(spark, tables_dir)
    logged_at = log_status(spark, _lines(spark, tables_dir), L.catalog_roots(spark, tables_dir), path)
    return (
        read_status(spark, path)
        .where(F.col("update_date") == F.lit(logged_at))
        .select("assembly", "coordinates_num", "mutations_num", "samples_num", "update_date")
    )


# ---------------------------------------------------------------------------
# Input quality
# ---------------------------------------------------------------------------


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input file: sample, assembly, header, blank and data line counts, header check."""
    return quality.file_inventory(_lines(spark, tables_dir))


def duplicate_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines written more than once in the same file, which the import collapses."""
    return quality.duplicate_lines(_lines(spark, tables_dir))


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed or unreachable data lines with a reason, written next to the lakes."""
    path = L.quarantine_path(spark, tables_dir)
    L.write_quarantine(quality.quarantine(_lines(spark, tables_dir)), path)
    return spark.read.schema(QUARANTINE).parquet(path).select(*QUARANTINE.fieldNames())


def multi_file_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose calls come from two or more files of one assembly."""
    return quality.multi_file_samples(_lines(spark, tables_dir))


def genotype_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw genotype values per assembly, their call and sample counts and hom class."""
    return quality.genotype_profile(call_table(spark, tables_dir))


def sample_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample call volume, zygosity mix and odd or unreachable calls."""
    return quality.sample_summary(call_table(spark, tables_dir))


def cross_assembly_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples imported under both hg19 and hg38."""
    return quality.cross_assembly(call_table(spark, tables_dir))


def manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File arrival log against the files present: missing, unlogged, redelivered, ok."""
    return quality.reconcile_manifest(_lines(spark, tables_dir), read_table(spark, tables_dir, "vcf_files"))


# ---------------------------------------------------------------------------
# Cohort views
# ---------------------------------------------------------------------------


def _alleles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_alleles(catalog_calls(spark, tables_dir))


def case_control_alleles(spark: SparkSession, tables_dir: str, cases: Column | None = None) -> DataFrame:
    """Whether cases carry an allele more or less often than controls, for every allele.

    ``cases`` tells cases by ``sample_id``.  The tables hold no diagnosis, so
    by default samples whose id ends in an odd digit stand in for them.
    """
    if cases is None:
        cases = F.right("sample_id", F.lit(1)).isin("1", "3", "5", "7", "9")
    return association.case_control(catalog_calls(spark, tables_dir), cases)


def homozygous_runs(spark: SparkSession, tables_dir: str, least_span: int = homozygosity.LEAST_SPAN) -> DataFrame:
    """Each sample's long stretches without a heterozygous call."""
    return homozygosity.homozygous_runs(catalog_calls(spark, tables_dir), least_span)


def export_frequency_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each assembly's allele counts as a VCF file that names no sample; return the records.

    The files, ``<assembly>.vcf``, and the table of their records lie in a new
    folder beside the lakes.
    """
    folder = fs.join(L.dataset_dir(spark, tables_dir), f"frequencies-{fs.run_id()}")
    table = fs.join(folder, "records")
    frequency.frequency_records(catalog_calls(spark, tables_dir)).write.parquet(table)
    records = spark.read.parquet(table)
    for assembly in _assemblies(spark, tables_dir):
        write_vcf(records.where(F.col("assembly") == assembly), fs.join(folder, f"{assembly}.vcf"))
    return records


# ---------------------------------------------------------------------------
# Lake layout
# ---------------------------------------------------------------------------


def bucket_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loci, alleles, calls, samples and widest allele per lake partition."""
    return layout.bucket_density(catalog_calls(spark, tables_dir))


def approx_bucket_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimates of the bucket_density cardinalities; exact calls."""
    return layout.approx_bucket_density(catalog_calls(spark, tables_dir))


def lake_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assembly, how many lake rows break each layout rule."""
    return layout.layout_check(L.lakes_of(spark, tables_dir), read_table(spark, tables_dir, "assemblies"))


def import_status_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimates of the import status counts, within 3%."""
    raw = scan_vcf(_lines(spark, tables_dir)).withColumn("assembly", assembly_of("file_path"))
    names = _assemblies(spark, tables_dir)
    return status_ops.approx_import_counts(
        raw.where(F.col("assembly").isin(names)), read_table(spark, tables_dir, "assemblies")
    )


# ---------------------------------------------------------------------------
# Request log
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Weekly batches
# ---------------------------------------------------------------------------


def withdraw_samples(spark: SparkSession, tables_dir: str, sample_ids: tuple[str, ...] = WITHDRAWN) -> DataFrame:
    """The lakes after some samples were withdrawn from them.

    Works on a copy of the imported lakes, one for each set of samples, so
    that lookups keep theirs.
    """
    from varlake.plans.withdrawal import copy_lakes, withdraw

    chosen = hashlib.sha1("\n".join(sorted(sample_ids)).encode()).hexdigest()[:12]
    source = L.ensure_lakes(spark, tables_dir)
    base = fs.join(L.dataset_dir(spark, tables_dir), f"withdrawn-{chosen}")
    roots = L.own_roots(spark, tables_dir, base)
    copy_lakes(spark, source, roots, base)
    withdraw(spark, roots, base, list(sample_ids))
    return read_lakes(spark, roots)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def _stream_dir(spark: SparkSession, tables_dir: str, job: str, table: str) -> str:
    return L.continuing_dir(spark, tables_dir, job, [table])
