"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask secrets, encode.

Each stage takes what its predecessor kept, written as Parquet and read
again, so a lost executor or a stopped run never repeats earlier stages'
work.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.llm import bag_minhash, chunked_bpe, credentials, decontaminate, weak_supervision
from varlake.llm.common import table
from varlake.llm.tokens import tokenizer_text
from varlake.sources.fs import join, workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return weak_supervision.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return bag_minhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_contaminated(docs, table(spark, folder, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside texts; every document stays."""
    return credentials.without_credentials(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return chunked_bpe.encode_texts(docs, tokenizer_text())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_credentials),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids of what is left."""
    base = join(workspace(spark), f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = join(base, f"stage-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
