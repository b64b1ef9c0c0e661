"""Profile the rated data: sizes, class balance, distributions and correlations with toxicity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.functions.cleaning import terms
from tonegauge.functions.metrics import total
from tonegauge.functions.ratings import binarize_label, has_valid_scores
from tonegauge.functions.text import (
    GOLD_FEATURES,
    comment_id,
    digest,
    gold_feature_columns,
)
from tonegauge.operators.frames import literal_frame
from tonegauge.operators.layers import filter_valid_ratings
from tonegauge.operators.ordering import cumulative_counts, range_slices
from tonegauge.schemas import SCORES
from tonegauge.session import materialize


def dataset_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def dataset_fingerprint(df: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """Return the row count and an eight-character version hash that is independent of row order."""
    row_hash = F.conv(F.substring(F.md5(text_col), 1, 15), 16, 10).cast("decimal(28,0)")
    summary = F.concat_ws(":", F.count("*"), total(row_hash))
    return df.agg(
        F.count("*").alias("n_rows"),
        F.substring(F.md5(summary), 1, 8).alias("dataset_hash"),
    )


def label_counts(corpus: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return the count and share of each class per label threshold, including empty classes."""
    classes = [
        F.struct(
            F.lit(float(threshold)).alias("label_threshold"),
            F.lit(label).alias("label"),
            F.count_if(binarize_label(threshold=threshold) == label).alias(
                "n_comments"
            ),
        )
        for threshold in thresholds
        for label in (0, 1)
    ]
    counts = corpus.agg(F.array(*classes).alias("classes"), F.count("*").alias("n_all"))
    class_counts = counts.select(F.inline("classes"), "n_all")
    return class_counts.withColumn("share", F.try_divide("n_comments", "n_all")).drop(
        "n_all"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per column.

    Spark's exact ``percentile`` holds all distinct values in one task; this ranks them in slices.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    values = numeric_df.unpivot([], list(columns), "column_name", "value").dropna()
    counts = materialize(
        values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    ranked = cumulative_counts(
        counts, ["column_name"], range_slices(counts, F.col("value"))
    )
    names_df = literal_frame(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    sum_of_squares = F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2)
    return (
        ranked.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("n").alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("stddev"),
            F.min("value").alias("minimum"),
            *(
                _quantile(percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            F.max("value").alias("maximum"),
        )
    )


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Count the rows retained and dropped by each layer, in a single scan of bronze."""
    text_counts = bronze.groupBy(
        has_valid_scores().alias("valid"), digest("comment_text").alias("text")
    ).agg(F.count("*").alias("n"))
    is_valid = F.col("valid")
    is_null_text = F.col("text").isNull()
    rows_per_text = {
        "bronze": F.col("n"),
        "valid": F.when(is_valid, F.col("n")),
        "silver": F.when(is_valid, 1),
        "gold": F.when(is_valid, 1),
        "training": F.when(is_valid & ~is_null_text, 1),
    }
    layers = []
    previous_count = rows_per_text["bronze"]
    for layer, row_count in rows_per_text.items():
        layers.append(
            F.struct(
                F.lit(layer).alias("layer"),
                total(row_count).alias("n_rows"),
                (total(previous_count) - total(row_count)).alias("n_dropped"),
                total(F.when(is_null_text, row_count)).alias("n_null_text"),
            )
        )
        previous_count = row_count
    return text_counts.agg(F.array(*layers).alias("layers")).select(F.inline("layers"))


def label_conflicts(bronze: DataFrame) -> DataFrame:
    """Return the texts that are labeled toxic in some rows and non-toxic in others."""
    grouped = filter_valid_ratings(bronze).groupBy(
        comment_id("comment_text").alias("comment_id")
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.sum(binarize_label()).alias("n_toxic"),
        F.min("toxicity").alias("min_toxicity"),
        F.max("toxicity").alias("max_toxicity"),
    ).filter((F.col("n_toxic") > 0) & (F.col("n_toxic") < F.col("n_rows")))


def feature_correlations(bronze: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per gold feature and score; null if either is constant."""
    features = filter_valid_ratings(bronze).select(
        *gold_feature_columns("comment_text"), *SCORES
    )
    # One group per feature keeps the aggregate small enough for whole-stage code generation.
    values = features.unpivot(list(SCORES), list(GOLD_FEATURES), "feature", "value")
    names_df = literal_frame(
        bronze.sparkSession, [(f,) for f in GOLD_FEATURES], "feature string"
    )
    correlations = [_pearson("value", score).alias(score) for score in SCORES]
    return (
        values.unionByName(names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(F.count("value").alias("n"), *correlations)
        .unpivot(["feature", "n"], list(SCORES), "score_name", "correlation")
        .select("feature", "score_name", "n", "correlation")
    )


def toxic_terms(corpus: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` terms positively associated with toxicity, ranked by chi-square."""
    # Append a null sentinel term to every text, so that its aggregated row holds the class sizes.
    doc_terms = F.array_append(
        F.array_distinct(terms("comment_text")), F.lit(None).cast("string")
    )
    occurrences = corpus.select(binarize_label().alias("label"), "comment_text").select(
        "label", F.explode(doc_terms).alias("term")
    )
    counts = materialize(
        occurrences.groupBy("term").agg(
            F.sum("label").alias("n_toxic"), F.sum(1 - F.col("label")).alias("n_other")
        )
    )
    class_sizes = counts.filter(F.col("term").isNull()).agg(
        total("n_toxic"), total("n_other")
    )
    total_toxic, total_other = class_sizes.first()
    total_docs = total_toxic + total_other

    n_toxic, n_other = (
        F.col(name).cast("decimal(18,0)") for name in ("n_toxic", "n_other")
    )
    association = (n_toxic * total_other - n_other * total_toxic).cast("double")
    doc_freq = (n_toxic + n_other).cast("double")
    marginal_product = (
        doc_freq * (total_docs - doc_freq) * float(total_toxic * total_other)
    )
    order = [F.round("chi_square", 6).desc(), F.col("term")]
    return (
        counts.filter(association > 0)
        .withColumn(
            "chi_square", total_docs * association * association / marginal_product
        )
        .orderBy(*order)
        .limit(k)
        .withColumn("term_rank", F.row_number().over(Window.orderBy(*order)))
        .select("term", "term_rank", "n_toxic", "n_other", "chi_square")
    )


def _pearson(x: str, y: str) -> Column:
    # Merging partial moments can leave a constant column with a variance just above 0.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def _quantile(fraction: float) -> Column:
    position = (F.col("n_all") - 1) * fraction
    lower = F.min(F.when(F.col("n_upto") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_upto") > F.ceil(position), F.col("value")))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)
