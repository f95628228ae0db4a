"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from hooplake.llm.storage import configure_arrow_batch_size

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_size_without_splitting_oversized_text(spark):
    def get_text_sizes_mib(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [[len(text) >> 20 for text in batch["text"].to_pylist()]]}
            )

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts = session.range(10, numPartitions=1).select(
        F.expr("repeat('a', if(id = 4, 9, 1) * 1048576)").alias("text")
    )
    result = texts.mapInArrow(get_text_sizes_mib, "sizes array<bigint>").collect()
    assert [batch.sizes for batch in result] == [[1, 1, 1, 1], [9], [1, 1, 1, 1], [1]]


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"
