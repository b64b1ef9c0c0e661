"""Evaluate registered models on rated comments and on live events that have a message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.metrics import (
    f1,
    is_flagged,
    confusion_matrix_counts,
    precision,
    predict_label,
    recall,
    total,
)
from tonegauge.functions.ratings import binarize_label
from tonegauge.functions.text import digest
from tonegauge.functions.times import arrival_date
from tonegauge.operators.frames import literal_frame, union_all
from tonegauge.operators.models import NaiveBayesModel, TextModel
from tonegauge.operators.scoring import Scorer, predict
from tonegauge.operators.tfidf import tokenize_documents
from tonegauge.schemas import SUBTYPES
from tonegauge.session import materialize

# Each model adds aggregate columns; beyond this many, whole-stage code generation no longer applies.
MODELS_PER_PASS = 12


def backtest(corpus: DataFrame, models: Sequence[NaiveBayesModel]) -> DataFrame:
    """Compute each model version's confusion matrix, precision, recall and F1 on a rated corpus."""
    keys = (digest("comment_text").alias("text"), binarize_label().alias("label"))
    documents = tokenize_documents(corpus, "comment_text", *keys)
    if len(models) > MODELS_PER_PASS:
        documents = materialize(documents)
    # A placeholder row per version keeps it in the report when the corpus is empty.
    placeholder_rows = [(model.version, None, None) for model in models]
    schema = "model_version bigint, label int, probability double"
    scores = [literal_frame(corpus.sparkSession, placeholder_rows, schema)]
    for start in range(0, len(models), MODELS_PER_PASS):
        batch = models[start : start + MODELS_PER_PASS]
        by_version = F.map_from_arrays(
            F.lit([model.version for model in batch]), "probabilities"
        )
        score = F.explode(by_version).alias("model_version", "probability")
        scores.append(Scorer.of(*batch).score_all(documents).select("label", score))
    predictions = union_all(scores).withColumn("prediction", predict_label())
    counts = predictions.groupBy("model_version").agg(*confusion_matrix_counts())
    return counts.select("*", precision(), recall(), f1())


def subtype_recall(corpus: DataFrame, model: TextModel) -> DataFrame:
    """Compute the model's recall and mean probability for each toxicity subtype."""
    labels = [binarize_label(subtype).alias(subtype) for subtype in SUBTYPES]
    positives = corpus.select("comment_text", *labels).filter(
        F.greatest(*SUBTYPES) == 1
    )
    key = digest("comment_text").alias("text")
    scored = predict(positives, model, "comment_text", key, *SUBTYPES)
    summaries = []
    for subtype in SUBTYPES:
        has_subtype = F.col(subtype) == 1
        n_comments = F.count_if(has_subtype)
        n_flagged = F.count_if(has_subtype & is_flagged())
        summaries.append(
            F.struct(
                F.lit(subtype).alias("subtype"),
                n_comments.alias("n_comments"),
                n_flagged.alias("n_flagged"),
                F.try_divide(n_flagged, n_comments).alias("recall"),
                F.avg(F.when(has_subtype, F.col("probability"))).alias(
                    "mean_probability"
                ),
            )
        )
    return scored.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def shadow_comparison(
    events: DataFrame, production: TextModel, staging: TextModel
) -> DataFrame:
    """Compare two models per day by flag agreement and mean absolute probability difference."""
    documents = tokenize_documents(events, "message", "seq", arrival_date())
    prod_prob, staging_prob = (F.col("probabilities")[i] for i in (0, 1))
    return (
        Scorer.of(production, staging)
        .score_all(documents)
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_flagged(prod_prob) & is_flagged(staging_prob)).alias(
                "n_both"
            ),
            F.count_if(is_flagged(prod_prob) & ~is_flagged(staging_prob)).alias(
                "n_production_only"
            ),
            F.count_if(~is_flagged(prod_prob) & is_flagged(staging_prob)).alias(
                "n_staging_only"
            ),
            F.avg(F.abs(prod_prob - staging_prob)).alias("mean_abs_diff"),
        )
    )


def live_quality(events: DataFrame, corpus: DataFrame, model: TextModel) -> DataFrame:
    """Compute daily precision and recall on events whose text exactly matches a rated comment.

    Events are pre-aggregated by day and text, and only rated texts found in the events are scored.
    """
    daily = materialize(
        events.groupBy(arrival_date(), digest("message").alias("text")).count()
    )
    rated = corpus.withColumn("text", digest("comment_text")).join(
        daily, "text", "left_semi"
    )
    predictions = predict(
        rated, model, "comment_text", "text", binarize_label().alias("label")
    )
    n = F.col("count")
    by_date = daily.join(predictions, "text", "left").groupBy("arrival_date")
    counts = by_date.agg(
        total(n).alias("n_events"),
        total(F.when(F.col("label").isNotNull(), n)).alias("n_rated"),
        *confusion_matrix_counts(n),
    )
    return counts.select("*", precision(), recall()).drop("tn")
