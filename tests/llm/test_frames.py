import pyarrow as pa
import pytest

from starloom.llm.frames import BATCH_BYTES, select_texts

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_select_texts_limits_arrow_batch_size(spark, own_limit):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs_df = session.range(200, numPartitions=1)
    docs_df = docs_df.selectExpr("id AS doc_id", f"lpad(id, {TEXT_BYTES}) AS text")
    max_batch_bytes = (
        select_texts(docs_df)
        .mapInArrow(get_batch_sizes, "size long")
        .groupBy()
        .max()
        .first()[0]
    )
    assert max_batch_bytes == pytest.approx(
        own_limit or BATCH_BYTES, abs=2 * TEXT_BYTES
    )
