"""Tests that join and window operators return correct results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tonegauge.operators.joins import (
    BROADCAST_SETTING,
    TermIndex,
    broadcast_if_small,
    salted_lookup,
)
from tonegauge.operators.ordering import (
    hash_slices,
    hot_key_slices,
    range_slices,
    with_running_aggregates,
)

N_ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data with a third of the rows on one hot key.

    A tenth of the remaining rows have a null key, and positions cluster near zero.
    """
    return spark.range(N_ROWS).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', if(id % 10 = 1, NULL, string(id % 701))) AS key",
        "exp(-id / 10) AS position",
        "nullif(pmod(xxhash64(id), 7), 0) AS value",
    )


def max_group_fraction(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] / N_ROWS


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize(
    "by, only_hot", [([], False), (["key"], False), (["key"], True)]
)
def test_running_aggregates_match_native_window(skewed, by, only_hot, exclusive):
    position = F.col("position")
    value = F.col("value")
    actual_df = with_running_aggregates(
        skewed,
        by=by,
        order=[position],
        slices=(
            hot_key_slices(skewed, by, position)
            if only_hot
            else range_slices(skewed, position)
        ),
        sums={"sum": value},
        maxima={"most": value},
        minima={"least": value},
        exclusive=exclusive,
    )
    window = Window.partitionBy(*by).orderBy(position)
    window = window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.max(value).over(window),
        F.min(value).over(window),
        F.coalesce(F.sum(value).over(Window.partitionBy(*by)), F.lit(0)),
    )
    assert_rows_equal(actual_df, expected_df)


def test_running_sum_includes_all_tied_rows(spark):
    df = create_df(spark, [(1,), (2,), (2,), (3,)], "x int")
    slices = range_slices(df, F.col("x"))
    counts_df = with_running_aggregates(
        df, order=["x"], slices=slices, sums={"n": F.lit(1)}
    )
    assert_rows_equal(counts_df, [(1, 1, 4), (2, 3, 4), (2, 3, 4), (3, 4, 4)])


def test_slices_are_balanced_on_skewed_data(spark, skewed):
    assert max_group_fraction(skewed, range_slices(skewed, F.col("position"))) < 0.04
    hashed_df = skewed.withColumn("hash", F.md5(F.col("id").cast("string")))
    assert max_group_fraction(hashed_df, hash_slices(spark, "hash")) < 0.04


def test_only_hot_keys_are_sliced(skewed):
    slices = hot_key_slices(skewed, ["key"], F.col("position"))
    assert max_group_fraction(skewed, "key", slices) < 0.02
    assert skewed.where(slices.isNull()).count() > 0.55 * N_ROWS


def test_salted_lookup_matches_left_join_and_distributes_hot_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup_df = skewed.where("key <> '5'").groupBy("key").count()
    joined_df = salted_lookup(skewed, lookup_df, "key", spread_by="id")
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left"))
    partition_ids = joined_df.select(
        "count", F.spark_partition_id().alias("task")
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < 0.25 * N_ROWS


@pytest.mark.parametrize(
    "budget, shuffles", [("100000000", False), ("5000", True), ("0", True)]
)
def test_vocabulary_is_broadcast_only_within_size_limit(
    skewed, configure, budget, shuffles
):
    configure({BROADCAST_SETTING: budget})
    tokens_df = skewed.select("id", F.col("key").alias("term"))
    idf = F.log(N_ROWS / F.count("*")).alias("idf")
    vocabulary_df = tokens_df.where("term <> '5'").groupBy("term").agg(idf)
    index = TermIndex(vocabulary_df)
    joined_df = index.attach(tokens_df)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffles
    assert_rows_equal(joined_df, tokens_df.join(vocabulary_df, "term", "left"))
    assert_rows_equal(
        index.unknown(tokens_df), tokens_df.join(vocabulary_df, "term", "left_anti")
    )

    counts_df = tokens_df.selectExpr("id DIV 5 AS document", "term", "id % 5 + 1 AS tf")
    weight = F.col("tf") * F.col("idf")
    expected_df = (
        counts_df.join(vocabulary_df, "term", "left")
        .groupBy("document")
        .agg(F.sum(weight))
    )
    assert_rows_equal(index.sums(counts_df, {"weight": weight}), expected_df)


def test_shuffled_vocabulary_uses_skew_join_for_hot_unknown_term(spark, configure):
    configure(
        {
            BROADCAST_SETTING: "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    tokens_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 'spam', string(id % 997)) AS term"
    )
    vocabulary_df = spark.range(997).selectExpr("string(id) AS term", "id AS idf")
    joined_df = TermIndex(vocabulary_df).attach(tokens_df)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("text_length, broadcasts", [(10, True), (10_000, False)])
def test_text_length_counts_towards_broadcast_limit(
    spark, configure, text_length, broadcasts
):
    configure({BROADCAST_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), text_length))
    joined_df = spark.range(100).join(broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcasts
