"""Fixed schemas and the constants that define the lake format.

Every reader in the package uses one of these schemas instead of inferring
one, so an empty lake or an empty input still has the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Width of a lake partition in genome positions.  Readers and writers must
# agree on it, or rows are silently lost, so it lives only here.
BUCKET_WIDTH = 1_000_000

# Default number of loci returned in the page of a range answer.
DEFAULT_LIMIT = 100

# Chromosome tokens a lookup request may name (after lower-casing).
QUERY_CHROM_TOKENS = [str(i) for i in range(1, 24)] + ["x", "y", "m"]

# The stored chromosome names those tokens map to: "chr" + upper-case token.
QUERYABLE_CHROMS = ["chr" + t.upper() for t in QUERY_CHROM_TOKENS]

# Largest bucket a 32-bit position can fall in; request positions are never
# negative, so lookups only ever touch buckets 0..MAX_BUCKET.
MAX_BUCKET = (2**31 - 1) // BUCKET_WIDTH

# Names of the ten tab-separated VCF columns we keep, in file order.
VCF_FIELDS = [
    "contig",
    "pos_text",
    "id",
    "ref",
    "alt",
    "qual",
    "filters",
    "info",
    "format",
    "sample_field",
]

VCF_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW = T.StructType(
    [T.StructField("file_path", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in VCF_FIELDS]
)

ENTRY = T.StructType(
    [
        T.StructField("ref", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("hom", T.ArrayType(T.StringType())),
        T.StructField("het", T.ArrayType(T.StringType())),
    ]
)

ENTRIES = T.ArrayType(ENTRY)

# One lake row: a locus with all its alleles.  chrom and pos_bucket are the
# partition columns and are stored in directory names, not in the files.
LOCUS = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("entries", ENTRIES),
        T.StructField("chrom", T.StringType()),
        T.StructField("pos_bucket", T.IntegerType()),
    ]
)

PAGE_ITEM = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("entries", ENTRIES),
    ]
)

STATUS = T.StructType(
    [
        T.StructField("assembly", T.StringType()),
        T.StructField("coordinates_num", T.LongType()),
        T.StructField("mutations_num", T.LongType()),
        T.StructField("samples_num", T.LongType()),
        T.StructField("update_date", T.StringType()),
    ]
)

VCF_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("import_batch", T.IntegerType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("assembly", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

ASSEMBLIES = T.StructType(
    [
        T.StructField("assembly", T.StringType()),
        T.StructField("lake_root", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("contig", T.StringType()),
        T.StructField("pos_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
