"""Writing VCF records as one file."""

from __future__ import annotations

import shutil
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.sources import fs

# Executors need pyarrow for the copying below, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = [
    "##fileformat=VCFv4.2",
    '##INFO=<ID=AC,Number=A,Type=Integer,Description="Copies of the allele in the cohort">',
    '##INFO=<ID=AN,Number=1,Type=Integer,Description="Chromosome copies in the cohort">',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
]


def write_vcf(records: DataFrame, path: str) -> None:
    """Write ``line`` of ``records`` in the order of ``line_no`` (from 1) to the new file ``path``.

    Many tasks sort and write parts.  One task then joins their bytes, as a
    single file needs; it holds a small buffer, and its file appears under
    ``path`` only when whole.
    """
    spark = records.sparkSession
    header = spark.createDataFrame([(i - len(HEADER), line) for i, line in enumerate(HEADER)], "line_no bigint, line string")
    parts = f"{path}-{fs.run_id()}"
    ordered = header.unionByName(records.select("line_no", "line")).orderBy("line_no")
    ordered.select("line").write.option("lineSep", "\n").text(parts)
    source, target = fs.qualify(spark, parts), fs.qualify(spark, path)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tag in batch.column(0).to_pylist():
                store, folder = arrow_fs.FileSystem.from_uri(source)
                whole = f"{folder}/whole-{tag}"
                files = store.get_file_info(arrow_fs.FileSelector(folder))
                with store.open_output_stream(whole) as out:
                    for name in sorted(f.path for f in files if f.base_name.startswith("part-")):
                        with store.open_input_stream(name) as part:
                            shutil.copyfileobj(part, out, 1 << 20)
                store.move(whole, arrow_fs.FileSystem.from_uri(target)[1])
        yield from ()

    # Each attempt of the task writes a file of its own.
    spark.range(1).select(F.expr("uuid()")).mapInArrow(join, "done int").collect()
    fs.delete_own(spark, parts)
