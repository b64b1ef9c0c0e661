"""Volume and drift metrics for live traffic. ``events`` must have a non-null message."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.functions.binning import unit_interval_bin
from tonegauge.functions.cleaning import terms
from tonegauge.functions.text import GOLD_FEATURES, digest, gold_feature_columns
from tonegauge.functions.times import arrival_date
from tonegauge.operators.events import storable_events
from tonegauge.operators.frames import limit_sketch_partitions
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.models import TextModel
from tonegauge.operators.ordering import (
    cumulative_counts,
    range_slices,
    with_running_aggregates,
)
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.tfidf import tokenize_documents, explode_terms, token_count
from tonegauge.session import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Sketch counters per reported term. Keeps the count error below 10% of the minimum share.
TRACKED_PER_REPORTED = 40


def feature_drift(events: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute daily and corpus means and the exact Kolmogorov-Smirnov distance per gold feature.

    A day's empirical CDF is constant between its own values, so the maximum difference occurs at
    or just below one of them. The corpus is therefore ranked once rather than once per day.
    """
    texts = events.select(arrival_date(), "message").union(
        corpus.select(F.lit(None).cast("date"), "comment_text")
    )
    features = texts.select("arrival_date", *gold_feature_columns("message"))
    values = features.unpivot("arrival_date", list(GOLD_FEATURES), "feature", "value")
    counts = materialize(values.groupBy(*values.columns).agg(F.count("*").alias("n")))
    slices = range_slices(counts, F.col("value"))

    value = F.col("value")
    n = F.col("n")
    is_baseline = F.col("arrival_date").isNull()
    with_baseline = with_running_aggregates(
        counts,
        by=["feature"],
        order=["value"],
        slices=slices,
        sums={
            "base": F.when(is_baseline, n),
            "base_mass": F.when(is_baseline, value * n),
        },
        maxima={"nearest": F.when(is_baseline, F.struct(value, n))},
    )
    n_tied = F.when(F.col("nearest.value") == value, F.col("nearest.n")).otherwise(0)
    live_counts = with_baseline.filter(~is_baseline).select(
        *counts.columns,
        F.try_divide("base", "base_total").alias("base_upto"),
        F.try_divide(F.col("base") - n_tied, "base_total").alias("base_below"),
        F.try_divide("base_mass_total", "base_total").alias("base_mean"),
    )
    d_plus = F.col("n_upto") / F.col("n_all") - F.col("base_upto")
    d_minus = F.col("base_below") - (F.col("n_upto") - n) / F.col("n_all")
    return (
        cumulative_counts(materialize(live_counts), ["arrival_date", "feature"], slices)
        .groupBy("arrival_date", "feature")
        .agg(
            F.sum(n).alias("n_events"),
            F.max("base_mean").alias("baseline_mean"),
            F.max("mean").alias("day_mean"),
            F.max(F.greatest(d_plus, d_minus)).alias("ks_distance"),
        )
    )


def score_drift(events: DataFrame, corpus: DataFrame, model: TextModel) -> DataFrame:
    """Compute the daily flagged share and population stability index (PSI) of model scores.

    PSI compares each day with the corpus over ten equal-width probability bins. Each bin count
    is smoothed by 0.5 to avoid log(0). A PSI above 0.25 usually indicates significant drift.
    """
    scorer = Scorer.of(model)
    n_bins = 10
    bin_counts = [
        F.count_if(unit_interval_bin("probability") == i) for i in range(n_bins)
    ]
    bin_shares = F.array(
        *((n + 0.5) / (F.count("*") + 0.5 * n_bins) for n in bin_counts)
    )
    documents = tokenize_documents(
        corpus, "comment_text", digest("comment_text").alias("text")
    )
    expected, flagged_share = (
        scorer.score(documents).agg(bin_shares, F.avg("prediction")).first()
    )

    scored_events = scorer.score(
        tokenize_documents(events, "message", "seq", arrival_date())
    )
    daily_stats = scored_events.groupBy("arrival_date").agg(
        F.count("*").alias("n_events"),
        F.avg("prediction").alias("flagged_share"),
        F.lit(flagged_share).cast("double").alias("baseline_flagged_share"),
        bin_shares.alias("shares"),
    )
    bin_psi = F.zip_with("shares", F.lit(expected), lambda p, q: (p - q) * F.log(p / q))
    psi = F.aggregate(bin_psi, F.lit(0.0), lambda acc, x: acc + x)
    return daily_stats.withColumn("stability_index", psi).drop("shares")


def vocabulary_coverage(events: DataFrame, model: TextModel) -> DataFrame:
    """Count out-of-vocabulary tokens and events with no in-vocabulary tokens per day."""
    documents = tokenize_documents(events, "message", "seq", arrival_date())
    term_counts = explode_terms(documents.withColumn("tokens", token_count()))
    known_tf = F.when(F.col("idf").isNotNull(), F.col("tf"))
    per_event = (
        _vocabulary(model).sums(term_counts, {"known": known_tf}).fillna(0, "known")
    )
    n_unknown = F.sum(F.col("tokens") - F.col("known"))
    return per_event.groupBy("arrival_date").agg(
        F.count("*").alias("n_events"),
        F.sum("tokens").alias("n_tokens"),
        n_unknown.alias("n_unknown"),
        F.try_divide(n_unknown, F.sum("tokens")).alias("unknown_share"),
        F.count_if(F.col("known") == 0).alias("n_prior_only"),
    )


def frequent_unknown_terms(
    events: DataFrame, model: TextModel, min_share: float = 0.005
) -> DataFrame:
    """Return out-of-vocabulary (OOV) terms with at least ``min_share`` of all OOV tokens.

    Builds a frequent-items sketch per task in a single pass to avoid shuffling the long tail of
    typos. Terms slightly below ``min_share`` may also be returned.
    """
    oov_terms = _vocabulary(model).unknown(
        events.select(F.explode(terms("message")).alias("term"))
    )
    threshold = 0.9 * min_share
    k = math.ceil(1 / threshold)
    top_k = F.expr(f"approx_top_k(term, {k}, {TRACKED_PER_REPORTED * k})")
    sketch = limit_sketch_partitions(oov_terms).agg(
        top_k.alias("top"), F.count("*").alias("n_unknown")
    )
    candidates = sketch.select(
        F.inline("top").alias("term", "approx_count"), "n_unknown"
    )
    return candidates.filter(F.col("approx_count") >= threshold * F.col("n_unknown"))


def daily_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct users, distinct messages and cumulative online store keys per day."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    daily_stats = (
        limit_sketch_partitions(storable_events(events))
        .groupBy(arrival_date())
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_estimate(build_hll_sketch("user_id")).alias("approx_users"),
            F.hll_sketch_estimate(build_hll_sketch("message")).alias("approx_messages"),
            build_hll_sketch("id").alias("ids"),
        )
    )
    cumulative_ids = F.hll_union_agg("ids").over(Window.orderBy("arrival_date"))
    return daily_stats.withColumn(
        "approx_store_keys", F.hll_sketch_estimate(cumulative_ids)
    ).drop("ids")


def _vocabulary(model: TextModel) -> TermIndex:
    return TermIndex(model.coefficients.select("term", "idf"))
