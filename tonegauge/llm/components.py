"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.corpus import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` must have two columns of node ids. Root nodes get no output row. Each iteration links
    every node to its smallest neighbour and then to that neighbour's smallest (pointer jumping),
    halving long chains. Both joins read materialized tables so that adaptive query execution can
    split the skewed partitions of high-degree nodes. No task has to collect a whole component.
    """
    edges = edges.select(F.inline(F.array(_canonical_edge(*map(F.col, edges.columns)))))
    while True:
        edges = store(edges.filter("node != root").distinct(), "edges")
        parents = store(edges.groupBy("node").agg(F.min("root").alias("root")), "roots")
        joined = edges.join(parents.toDF("node", "own"), "node")
        joined = joined.join(parents.toDF("root", "next"), "root", "left")
        parent = F.col("own")
        candidate = F.coalesce("next", "root")
        if joined.filter(parent != candidate).isEmpty():
            return parents
        shortcuts = F.array(
            _canonical_edge(F.col("node"), F.least(parent, candidate)),
            _canonical_edge(parent, candidate),
        )
        edges = joined.select(F.inline(shortcuts))


def _canonical_edge(src: Column, dst: Column) -> Column:
    return F.struct(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
