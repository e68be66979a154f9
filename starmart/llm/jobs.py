"""The corpus jobs: each reads its tables from a data folder and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    contamination,
    filter_audit,
    hard_negatives,
    language,
    length_packing,
    licences,
    near_copies,
    personal_data,
    quality,
    repeats,
    secret_scan,
    token_blocks,
    warc,
)
from starmart.llm.session import use_text_batches
from starmart.llm.spans import plain_count, span_list
from starmart.sources.tables import Warehouse, new_scratch_dir, read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_text_batches(spark)
    return read_table(spark, data_dir, "documents")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, log ratio and verdict of every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    judged = quality.add_verdicts(docs, read_table(spark, data_dir, "labels"), "verdict")
    return judged.select("doc_id", "verdict.*")


def packed_token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of token ids of one width, with segment ends and positions."""
    return token_blocks.token_blocks(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item where the document contains the item, with the share it has."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = contamination.add_matches(docs, read_table(spark, data_dir, "benchmark"), "matches")
    return found.select("doc_id", F.inline("matches"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = length_packing.document_pieces(_documents(spark, data_dir))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return length_packing.pack(checked)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the plain kinds, and all spans.

    The ledger of scanned contents stays in the warehouse of ``data_dir``, so a
    later run reads only what is new.
    """
    docs = _documents(spark, data_dir).select("doc_id", "text")
    ledger = Warehouse.for_source(spark, data_dir).child("secret_scans")
    found = secret_scan.add_secrets(docs, ledger, "secrets")
    return found.select(
        "doc_id",
        *[plain_count("secrets", kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(span_list("secrets", plain=True), 256).alias("base_sha256"),
        span_list("secrets").alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies and the number of linked texts of every document."""
    return near_copies.near_copy_classes(_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain forms, and all spans."""
    docs = _documents(spark, data_dir)
    found = docs.select("doc_id", personal_data.personal_data_in("text").alias("found"))
    return found.select(
        "doc_id",
        *[plain_count("found", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(span_list("found", plain=True), 256).alias("base_sha256"),
        span_list("found").alias("spans"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with likelihoods fitted on documents of known language."""
    return language.page_languages(read_table(spark, data_dir, "pages"), _documents(spark, data_dir))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that reads like a licence notice, with its family."""
    return licences.licence_notices(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that a document before it has."""
    kept = repeats.remove_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives and reports each record as read back from them."""
    use_text_batches(spark)
    folder = new_scratch_dir(spark, "web-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select(
        warc.page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
        "intact",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order they can be applied in."""
    path = f"{data_dir.rstrip('/')}/documents.parquet"
    counts = filter_audit.count_failures(spark, path, read_table(spark, data_dir, "labels"))
    return filter_audit.order_report(counts)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, for each of its nearest positives.

    A seventh of the labels is shifted by one, and vectors are compared as
    whole numbers of 256ths.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.mine(rows, F.col("vec_id") % 50 == 0)
