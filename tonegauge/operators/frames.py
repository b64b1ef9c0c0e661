"""Utilities for creating and transforming DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonegauge.session import materialize


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition for expensive text processing if the scan would use at most half the cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() * 2 > n_cores else df.repartition(n_cores, key)
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce so the number of sketches to merge scales with cluster size, not data size."""
    return df.coalesce(task_count(df.sparkSession))


def with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id, materializing the result to keep ids stable across actions."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, it needs no Python worker."""
    if not rows:
        return empty_frame(spark, schema)
    row_type = StructType.fromDDL(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a skewed group shuffles at
    most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """Return the first ``n`` rows, in arbitrary order unless ``order_by`` is set."""
    return (df.orderBy(order_by) if order_by else df).limit(n)
