"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document gets a deterministic hash. A source is repeated for as many full epochs as its target
allows, and the remainder is filled with documents below a hash threshold. The threshold comes from
a histogram of sizes by hash bucket, refining only the boundary bucket. Documents are never sorted
or grouped by source, and the mix for a smaller budget is always a subset of that for a larger one.

Null text has size 0, and null is treated as a separate source. Documents are never split, so a
source deviates from its target by at most half a document. Rows with the same ``doc_id``, including
null, have the same hash and are sampled together. Empty input yields empty output.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.llm.corpus import WHITE_SPACE, store, text_or_empty
from tonegauge.operators.joins import broadcast_if_small

HASH_BITS = 60
BUCKET_BITS = 10

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up weights by source name, falling back to ``default``."""
    pairs = (
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    )
    weight = F.try_element_at(
        F.create_map(*pairs).cast("map<string, double>"), F.col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def cycled_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats ``cycle`` over sources in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return lambda sources: sources.withColumn(
        "weight", weights[source_idx % len(cycle)]
    )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))


class Mixture:
    """Allocate ``budget`` times the total corpus size across sources by weight.

    Each source is capped at ``max_epochs`` times its own size, and any excess is redistributed to
    the others by weight. ``size`` is the document size expression and defaults to the word count.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        budget: float = 1.0,
        max_epochs: int = 1,
        size: Column | None = None,
        seed: int = 0,
    ):
        self._docs = docs
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS
        )
        size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast(
            "bigint"
        )
        sizes = docs.select(
            "doc_id", F.col("source").cast("string"), size.alias("size")
        )
        self._sizes = store(sizes, "document-sizes")
        sources = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        self.sources = self._with_thresholds(
            _add_targets(weighting(sources), budget, max_epochs)
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, its source's ``source_size`` and ``target``,
        ``taken`` (total size across all copies), ``source`` and ``n_copies``."""
        n_copies = self._n_copies()
        return _join_source(self._sizes, self.sources).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * n_copies).alias("taken"),
            "source",
            n_copies.alias("n_copies"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, one row per copy, numbered from 1 in the ``epoch`` column.

        An existing ``epoch`` column is overwritten; all other columns are preserved.
        """
        docs = self._docs.drop("epoch")
        rows = docs.select(
            "doc_id", F.col("source").cast("string"), F.struct("*").alias("row")
        )
        n_copies = self._n_copies()
        epochs = F.when(n_copies > 0, F.sequence(F.lit(1), n_copies.cast("int")))
        return _join_source(rows, self.sources).select(
            "row.*", F.explode(epochs).alias("epoch")
        )

    def _n_copies(self) -> Column:
        return F.col("n_epochs") + (self._draw < F.col("threshold")).cast("bigint")

    def _with_thresholds(self, targets: DataFrame) -> DataFrame:
        """Add ``n_epochs`` (full epochs) and the hash ``threshold`` for sampling an extra copy.

        Until a source is resolved, ``is_open`` is true, ``threshold`` is the start of its boundary
        bucket, and ``missing`` is the target size remaining after all earlier buckets.
        """
        n_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remaining = F.col("target") - n_epochs * F.col("source_size")
        plan = targets.withColumns(
            {
                "n_epochs": n_epochs,
                "threshold": F.lit(0).cast("bigint"),
                "missing": remaining,
                "is_open": remaining > 0,
            }
        )
        plan = broadcast_if_small(plan)
        for low_bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            if plan.filter("is_open").isEmpty():
                break
            refined = self._refine(plan.filter("is_open"), low_bits)
            plan = broadcast_if_small(plan.filter("not is_open").unionByName(refined))
        return plan.drop("missing", "is_open")

    def _refine(self, plan: DataFrame, low_bits: int) -> DataFrame:
        """Narrow each source's boundary to one bucket of ``2 ** low_bits`` hashes."""
        size = F.col("size")
        remaining = F.col("missing")
        start = F.col("start")
        in_boundary = (
            F.shiftright(self._draw - F.col("threshold"), low_bits + BUCKET_BITS) == 0
        )
        bucket = F.shiftleft(F.shiftright(self._draw, low_bits), low_bits).alias(
            "start"
        )
        histogram = (
            _join_source(self._sizes, plan)
            .filter(in_boundary & (size > 0))
            .groupBy(*plan.columns, bucket)
            .agg(F.sum(size).alias("size"), F.count("*").alias("n_docs"))
        )
        cumulative_size = F.sum(size).over(Window.partitionBy("source").orderBy(start))
        boundary = histogram.withColumn("missing", remaining - (cumulative_size - size))
        boundary = boundary.filter((remaining > 0) & (remaining <= size))
        needs_refinement = (F.col("n_docs") > 1) & F.lit(low_bits > 0)
        include_bucket = ~needs_refinement & (2 * remaining >= size)
        threshold = F.when(include_bucket, start + (1 << low_bits)).otherwise(start)
        return boundary.withColumns(
            {"threshold": threshold, "is_open": needs_refinement}
        ).select(*plan.columns)


def _add_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: min(cap, weight * shared level).

    Sources saturate in order of their cap-to-weight ratio. Each source yields a candidate level by
    assuming that all preceding sources are saturated; the shared level is the maximum candidate.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - F.coalesce(
            F.sum(used).over(preceding_rows), F.lit(0)
        )

    level = F.try_divide(
        remaining(budget * F.col("source_size"), cap), remaining(weight, weight)
    )
    levels = sources.withColumn("level", F.when(weight > 0, level))
    level = F.coalesce(F.max("level").over(all_rows), F.lit(0.0))
    return levels.withColumn(
        "target", F.least(cap.cast("double"), level * weight)
    ).drop("level")


def _join_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "planned")
    return df.join(sources, F.col("source").eqNullSafe(F.col("planned"))).drop(
        "planned"
    )
