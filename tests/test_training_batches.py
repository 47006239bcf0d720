"""Tests for Arrow batching of the examples passed to forest training tasks."""

import pytest

from airloom.forecasting import forest
from airloom.session import session_settings

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(("chosen", "used"), [(None, "2147483647"), ("65536", "65536")])
def test_training_batches_are_row_limited_unless_byte_limit_is_configured(
    spark, chosen, used
):
    examples_df = spark.range(120_000).selectExpr(
        "id % 24 AS hour", "double(id % 7) AS label"
    )
    with session_settings(spark, {MAX_BATCH_BYTES_SETTING: chosen} if chosen else {}):
        with forest.training_set(examples_df, ["hour"], "label"):
            assert spark.conf.get(MAX_BATCH_BYTES_SETTING, None) == used
        assert spark.conf.get(MAX_BATCH_BYTES_SETTING, None) == chosen
