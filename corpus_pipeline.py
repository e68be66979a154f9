"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the rows that go on, with
the columns of the documents table; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import contamination, length_packing, near_copies, personal_data, quality
from starmart.llm.session import use_text_batches
from starmart.sources.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like trusted text."""
    use_text_batches(spark)
    return quality.drop_rejected(docs, read_table(spark, data_dir, "labels"))


def near_copy_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    use_text_batches(spark)
    return near_copies.drop_near_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    use_text_batches(spark)
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    use_text_batches(spark)
    return personal_data.mask_personal_data(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a packed sequence."""
    use_text_batches(spark)
    return length_packing.pack(length_packing.document_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copy_removal", near_copy_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("personal_data_masking", personal_data_masking),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
