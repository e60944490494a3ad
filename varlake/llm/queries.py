"""The training-data operators applied to whole tables of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from varlake.llm import (
    bag_minhash,
    chunked_bpe,
    credentials,
    decontaminate,
    licenses,
    pu_classifier,
    sentence_spans,
    simhash,
    templates,
    token_archive,
    weak_supervision,
)
from varlake.llm.common import table
from varlake.llm.tokens import tokenizer_text
from varlake.sources.fs import join, workspace

END_OF_DOCUMENT = 2


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return templates.extract_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    return sentence_spans.without_repeats(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's form, and whether the quality rules keep it."""
    return weak_supervision.judged(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learned from the labelled ones."""
    return pu_classifier.scored(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return bag_minhash.near_duplicates(table(spark, folder, "documents"))


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new archive and return what its files hold."""
    path = join(workspace(spark), f"token-archive-{uuid.uuid4().hex}")
    token_archive.write_archive(table(spark, folder, "documents"), path, tokenizer_text(), END_OF_DOCUMENT)
    return token_archive.token_index(spark, path)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of both."""
    return chunked_bpe.token_digests(table(spark, folder, "documents"), tokenizer_text())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by count and place."""
    return credentials.credentials(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_notices(table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group it is linked with."""
    return simhash.similar_documents(table(spark, folder, "documents"))
