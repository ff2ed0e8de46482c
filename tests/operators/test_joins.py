from pyspark.sql.functions import count

from tallyhouse.operators.joins import lookup_join
from tests.support import assert_rows, make_df, get_physical_plan, settings

# Disable broadcast joins and lower the AQE thresholds so a few megabytes are planned like terabytes.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows_by_default(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 1), (None, 2), ("b", 3)])
    lookup_df = make_df(spark, "key string, fact int", [("a", 10), (None, 20)])
    matched = [("a", 1, 10), ("a", 1, 10), (None, 2, 20)]
    assert_rows(lookup_join(df, lookup_df, ["key"]), [*matched, ("b", 3, None)])
    assert_rows(lookup_join(df, lookup_df, ["key"], "inner"), matched)


def test_hot_key_triggers_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(count("*").alias("peers")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)
