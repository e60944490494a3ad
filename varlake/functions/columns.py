"""Column expressions used across the package.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python at run time.  None of them
raises under ANSI mode: malformed text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varlake.schema import BUCKET_WIDTH

# White space as the lake's text rules define it: space, tab, line feed,
# vertical tab, form feed and carriage return.
WS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_line(line: Column | str) -> Column:
    """True for a VCF data line: not blank or white space only, no leading '#'."""
    line = _col(line)
    return (~line.startswith("#")) & (~line.rlike("^" + WS + r"*\z"))


def is_blank_line(line: Column | str) -> Column:
    """True for an empty or white-space-only line."""
    return _col(line).rlike("^" + WS + r"*\z")


def tab_field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th element of a split line; missing or empty gives null."""
    return F.nullif(F.get(fields, index), F.lit(""))


def file_name(path: Column | str) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def sample_id(path: Column | str) -> Column:
    """Sample id of a VCF file: its file name up to the first '.'.

    ``input/VX1/hg19/VX1.filtered.vcf.gz`` gives ``VX1``.  The id never comes
    from the header, and its case is kept.
    """
    return F.substring_index(file_name(path), ".", 1)


def assembly_of(path: Column | str) -> Column:
    """Assembly of a VCF file: the folder that holds it; null without one."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def fold_contig(contig: Column | str) -> Column:
    """Chromosome of a contig: the contig up to its first '_'.

    ``chr1_gl000191_random`` folds into ``chr1`` with no coordinate shift; no
    'chr' prefix is added, so ``7`` stays ``7``.
    """
    return F.substring_index(_col(contig), "_", 1)


def to_position(text: Column | str) -> Column:
    """POS text to a 32-bit int.

    Valid text is an optional sign and ASCII digits with white space around;
    anything else (``NA``, ``12.7``, ``1,204,311``, ``2.5e6``) or a value that
    overflows 32 bits gives null.
    """
    text = _col(text)
    digits = F.regexp_extract(text, "^" + WS + r"*([+-]?[0-9]+)" + WS + r"*\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def pos_bucket(pos: Column | str) -> Column:
    """Lake partition of a position: floor(pos / BUCKET_WIDTH); null with pos.

    Floor, not truncation, so a negative position lands below zero.
    """
    return F.floor(_col(pos) / F.lit(BUCKET_WIDTH)).cast("int")


def is_hom(sample_field: Column | str) -> Column:
    """True exactly when the sample field starts with ``1/1``.

    Everything else counts as het: ``0/1``, ``1|1``, ``0/0``, ``./.``, ``1``
    and a missing field alike.
    """
    return F.coalesce(_col(sample_field).startswith("1/1"), F.lit(False))


def genotype(sample_field: Column | str) -> Column:
    """The genotype part of a sample field: the text before its first ':'."""
    return F.substring_index(_col(sample_field), ":", 1)


def canonical_chrom(token: Column | str) -> Column:
    """Stored chromosome for a query token: ``x`` and ``X`` both give ``chrX``."""
    return F.concat(F.lit("chr"), F.upper(_col(token)))
