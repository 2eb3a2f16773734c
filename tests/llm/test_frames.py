import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablemill.llm.frames import materialize_and_cleanup

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


def test_limits_arrow_batch_size_for_long_texts(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(10, 50, numPartitions=1).select(
        F.repeat("id", MEGABYTE // 2)
    )
    batch_sizes = [
        size
        for (size,) in materialize_and_cleanup(
            texts_df.mapInArrow(count_rows, "rows bigint")
        ).collect()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 9


def test_restores_session_config_when_materialization_fails(spark):
    original_value = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    with pytest.raises(PySparkException):
        materialize_and_cleanup(spark.range(1).select("id", "id"))
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == original_value
