import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators import partitioning


@pytest.mark.parametrize("frequent", [-1, None])
def test_detects_skewed_key_with_few_false_positives(spark, monkeypatch, frequent):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1000)
    is_frequent = col("id") % 5 == 0
    key = when(is_frequent, frequent).otherwise(col("id"))
    df = spark.range(10_000).withColumn("key", key)
    is_skewed = partitioning.detect_skewed_keys(df, ["key"])
    assert df.filter(is_skewed & is_frequent).count() == 2000
    assert df.filter(~is_skewed).count() > 7800


def test_uniform_small_and_empty_tables_have_no_skewed_keys(spark):
    small_df = spark.range(100).withColumn("id", lit(1))
    for df in (spark.range(5_000_000), small_df, spark.range(0)):
        assert df.filter(partitioning.detect_skewed_keys(df, ["id"])).isEmpty()
