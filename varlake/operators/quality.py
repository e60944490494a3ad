"""Input quality reports: what the import reads, merges, collapses or cannot reach.

All of them are single-pass aggregations over the raw lines or the typed
calls, keyed by file, sample or assembly, with map-side combining; none
holds a whole file or sample in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import assembly_of, genotype, is_blank_line, is_data_line, sample_id
from varlake.schema import QUERYABLE_CHROMS


def _flag_count(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``_order``: the position of each line in its table file.

    Lines of a VCF keep their file order in the table, so the Parquet row
    index (with the table file's path) orders them without a global sort.
    """
    return lines.select(
        "*",
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_order"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per input file: sample, assembly, line counts and header check.

    ``header_sample`` is the tenth field of the file's first ``#CHROM`` line;
    ``sample_mismatch`` flags a header naming another sample than the file
    name.  ``distinct_alleles`` counts (chrom, pos, ref, alt) of the file's
    calls, skipping tuples with a null.
    """
    from varlake.operators.calls import to_calls
    from varlake.sources.vcf import scan_vcf

    ordered = with_line_order(lines)
    header = F.col("line").startswith("#")
    blank = is_blank_line("line") & ~header
    per_file = ordered.groupBy("file_path").agg(
        _flag_count(header).alias("header_lines"),
        _flag_count(blank).alias("blank_lines"),
        _flag_count(~header & ~blank).alias("data_lines"),
        F.min_by(F.col("line"), F.when(F.col("line").startswith("#CHROM"), F.col("_order"))).alias("_chrom_line"),
    )
    calls = to_calls(scan_vcf(lines))
    alleles = calls.groupBy("file_path").agg(
        F.count_distinct("chrom", "pos", "ref", "alt").alias("distinct_alleles")
    )
    hs = F.get(F.split(F.col("_chrom_line"), "\t"), 9)
    out = per_file.join(alleles, "file_path", "left")
    return out.select(
        "file_path",
        sample_id("file_path").alias("sample_id"),
        assembly_of("file_path").alias("assembly"),
        "header_lines",
        "blank_lines",
        "data_lines",
        hs.alias("header_sample"),
        F.coalesce(hs != sample_id("file_path"), F.lit(False)).alias("sample_mismatch"),
        F.coalesce("distinct_alleles", F.lit(0)).cast("long").alias("distinct_alleles"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data lines written two or more times in the same file, with their copy count."""
    return (
        lines.where(is_data_line("line"))
        .groupBy("file_path", "line")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that are malformed or unreachable by lookups, with the first reason.

    Reasons, in order: ``short`` (under ten fields), ``extra_fields`` (over
    ten), ``bad_position`` (POS is not a 32-bit integer) and
    ``unqueryable_chrom`` (the folded chromosome is not chr1-chr23, chrX,
    chrY or chrM exactly).  The import still takes these lines.
    """
    from varlake.functions.columns import fold_contig, tab_field, to_position

    data = lines.where(is_data_line("line"))
    fields = F.split(F.col("line"), "\t")
    staged = data.select(
        "file_path",
        "line",
        F.size(fields).alias("_n"),
        tab_field(fields, 0).alias("contig"),
        tab_field(fields, 1).alias("pos_text"),
    )
    reason = (
        F.when(F.col("_n") < 10, F.lit("short"))
        .when(F.col("_n") > 10, F.lit("extra_fields"))
        .when(to_position("pos_text").isNull(), F.lit("bad_position"))
        .when(~F.coalesce(fold_contig("contig").isin(QUERYABLE_CHROMS), F.lit(False)), F.lit("unqueryable_chrom"))
    )
    return (
        staged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_path", "line", "contig", "pos_text", "reason")
    )


def multi_file_samples(lines: DataFrame) -> DataFrame:
    """Samples with two or more files in one assembly, which the import merges."""
    files = lines.select(
        assembly_of("file_path").alias("assembly"), sample_id("file_path").alias("sample_id"), "file_path"
    ).distinct()
    # One row per file of a sample: bounded by that sample's file count.
    return (
        files.groupBy("assembly", "sample_id")
        .agg(F.sort_array(F.collect_list("file_path")).alias("files"))
        .where(F.size("files") >= 2)
        .select("assembly", "sample_id", F.size("files").alias("n_files"), "files")
    )


def genotype_profile(calls: DataFrame) -> DataFrame:
    """Calls and samples per (assembly, raw genotype), with the hom class it gets."""
    gt = genotype("sample_field")
    return (
        calls.select("assembly", "sample_id", gt.alias("genotype"))
        .groupBy("assembly", "genotype")
        .agg(F.count("*").alias("calls"), F.count_distinct("sample_id").alias("samples"))
        .select(
            "assembly",
            "genotype",
            "calls",
            "samples",
            F.coalesce(F.col("genotype").startswith("1/1"), F.lit(False)).alias("is_hom"),
        )
    )


def sample_summary(calls: DataFrame) -> DataFrame:
    """Per (assembly, sample): volume, zygosity mix and odd or unreachable calls."""
    allele = F.struct("chrom", "pos", "ref", "alt")
    return calls.groupBy("assembly", "sample_id").agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("calls"),
        _flag_count(F.col("is_hom")).alias("hom_calls"),
        _flag_count(~F.col("is_hom")).alias("het_calls"),
        _flag_count(F.col("pos").isNull()).alias("null_pos_calls"),
        _flag_count(F.coalesce(F.col("contig").contains("_"), F.lit(False))).alias("folded_calls"),
        _flag_count(F.coalesce(F.col("alt").contains(","), F.lit(False))).alias("multiallelic_calls"),
        F.count_distinct(allele).alias("distinct_alleles"),
    )


def cross_assembly(calls: DataFrame, first: str = "hg19", second: str = "hg38") -> DataFrame:
    """Samples with calls under both assemblies, with calls and files in each."""
    a = F.col("assembly") == first
    b = F.col("assembly") == second
    return (
        calls.where(a | b)
        .groupBy("sample_id")
        .agg(
            _flag_count(a).alias(f"{first}_calls"),
            _flag_count(b).alias(f"{second}_calls"),
            F.count_distinct(F.when(a, F.col("file_path"))).alias(f"{first}_files"),
            F.count_distinct(F.when(b, F.col("file_path"))).alias(f"{second}_files"),
        )
        .where((F.col(f"{first}_calls") > 0) & (F.col(f"{second}_calls") > 0))
    )


def reconcile_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Arrival log against files present: never arrived, unlogged, redelivered or ok."""
    present = lines.select("file_path").distinct().withColumn("in_lines", F.lit(True))
    arrivals = files.groupBy("file_path").agg(
        F.count("*").alias("arrivals"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("import_batch").alias("first_batch"),
        F.count_distinct("landed_at").alias("_landings"),
    )
    both = present.join(arrivals, "file_path", "full")
    in_lines = F.coalesce(F.col("in_lines"), F.lit(False))
    n = F.coalesce(F.col("arrivals"), F.lit(0)).cast("long")
    state = (
        F.when((n > 0) & ~in_lines, F.lit("never_arrived"))
        .when(in_lines & (n == 0), F.lit("unlogged"))
        .when(F.coalesce(F.col("_landings"), F.lit(0)) >= 2, F.lit("redelivered"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "file_path",
        in_lines.alias("in_lines"),
        n.alias("arrivals"),
        "first_landed_at",
        "last_landed_at",
        F.col("first_batch").cast("int").alias("first_batch"),
        state.alias("state"),
    )
