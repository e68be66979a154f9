"""Session settings for long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_BATCH_ROWS = 1000


def use_text_batches(spark: SparkSession) -> None:
    """Sends long texts to Python a thousand at a time, unless the session has its own batch size."""
    if spark.conf.get(BATCH_CONF) == "10000":
        spark.conf.set(BATCH_CONF, str(TEXT_BATCH_ROWS))
