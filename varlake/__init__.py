"""varlake: a genomic variant lake on Spark.

Single-sample VCF text is inverted into one row per genome position (locus),
holding every allele seen there and the samples that carry it on both copies
(``hom``) or on one (``het``).  Each genome assembly gets its own Parquet lake,
partitioned by chromosome and million-base bucket.  Lookups answer single
positions, closed ranges, or whole logs of lookup requests at once.

Layout:

* ``varlake.schema``     fixed schemas and format constants
* ``varlake.functions``  column expressions (parsing, bucketing, JSON bodies)
* ``varlake.sources``    readers and writers: VCF text, input tables, lakes, status
* ``varlake.operators``  DataFrame transformations: calls, alleles, lookups, QC
* ``varlake.plans``      end-to-end jobs over a folder of input tables
* ``varlake.streaming``  Structured Streaming imports and request answering
"""

__all__ = ["schema"]
