import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cityloom.llm.batches import DOCUMENT_BATCH_CONF, with_small_batches

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_max_batch_size(docs) -> int:
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    return docs.select(F.max(arrow_udf(get_batch_bytes, "bigint")("text"))).first()[0]


def test_limits_arrow_batch_size_without_modifying_caller_session(spark):
    docs = (
        spark.range(1000, 1300, numPartitions=1)
        .selectExpr("id AS doc_id", "repeat(id, 10000) AS text")
        .cache()
    )
    assert (
        get_max_batch_size(with_small_batches(docs))
        < 1.1 * int(DOCUMENT_BATCH_CONF[BATCH_BYTES_CONF])
        < get_max_batch_size(docs)
    )
    assert (
        spark.conf.get(BATCH_BYTES_CONF, None) is None and docs.storageLevel.useMemory
    )
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]
    docs.unpersist()


def test_respects_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "100000")
    assert (
        get_max_batch_size(
            with_small_batches(
                session.range(1000, 2000).selectExpr("repeat(id, 1000) AS text")
            )
        )
        < 110_000
    )
