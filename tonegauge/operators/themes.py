"""Cluster flagged comments into themes, such as abuse types and repeated-message campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.functions.metrics import is_flagged
from tonegauge.functions.text import digest
from tonegauge.operators.clustering import cluster_documents
from tonegauge.operators.frames import top_per_group
from tonegauge.operators.joins import broadcast_if_small, salted_lookup
from tonegauge.operators.models import TextModel
from tonegauge.operators.scoring import predict
from tonegauge.operators.tfidf import tokenize_documents, idf_fit, term_counts
from tonegauge.session import materialize

# Terms with a toxic likelihood ratio of at most e^0.4 (about 1.5) are treated as harmless.
HARMLESS_COEFFICIENT = 0.4
UNCLUSTERED = -1


def comment_themes(
    events_df: DataFrame, model: TextModel, max_themes: int = 12, n_terms: int = 6
) -> DataFrame:
    """Cluster the distinct messages that ``model`` flags and return one summary row per cluster.

    Uses cosine similarity over terms that occur in multiple flagged messages. Terms the model
    rates as harmless are excluded but unknown terms are kept, so new slang can form a theme.
    Distinct messages are weighted equally, so mass duplicates show up as a high ``example_share``
    instead of dominating other themes. Well-separated themes, up to ``max_themes``, are numbered
    from 1 by descending event count; theme 0 holds the unclustered messages.
    """
    scored_df = predict(events_df.dropna(subset="message"), model, "message", "seq")
    flagged_df = events_df.join(scored_df.filter(is_flagged()), "seq").withColumn(
        "text", digest("message")
    )
    flagged_df = materialize(
        flagged_df.select(
            "seq", "text", "message", "user_id", "arrived_at", "probability"
        )
    )
    messages_df = materialize(
        flagged_df.groupBy("text", "message").agg(F.count("*").alias("copies"))
    )
    documents_df = materialize(tokenize_documents(messages_df, "message", "text"))
    harmless_terms_df = model.coefficients.filter(
        F.col("coefficient") <= HARMLESS_COEFFICIENT
    ).select("term")
    vocabulary_df = materialize(
        idf_fit(documents_df)
        .filter(F.col("doc_freq") > 1)
        .join(harmless_terms_df, "term", "left_anti")
    )
    clusters_df = cluster_documents(documents_df, vocabulary_df, "text", max_themes)
    assignments_df = materialize(
        documents_df.select("text")
        .join(clusters_df, "text", "left")
        .fillna(UNCLUSTERED)
    )

    activity_df = (
        salted_lookup(flagged_df, assignments_df, "text", spread_by="seq")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("probability").alias("mean_probability"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    cluster_sizes_df = broadcast_if_small(
        assignments_df.groupBy("cluster").agg(F.count("*").alias("n_messages"))
    )
    top_messages_df = top_per_group(
        messages_df.join(assignments_df, "text"),
        ["cluster"],
        [F.desc("copies"), "text"],
        1,
        "place",
    )
    top_terms_df = _distinctive_terms(
        documents_df.join(assignments_df, "text"),
        vocabulary_df,
        cluster_sizes_df,
        n_terms,
    )

    is_clustered = F.col("cluster") != UNCLUSTERED
    rank_window = Window.partitionBy(is_clustered).orderBy(F.desc("n_events"), "text")
    return (
        activity_df.join(top_messages_df, "cluster")
        .join(cluster_sizes_df, "cluster")
        .join(top_terms_df, "cluster", "left")
        .select(
            F.when(is_clustered, F.row_number().over(rank_window))
            .otherwise(0)
            .alias("theme_id"),
            F.coalesce("top_terms", F.lit("")).alias("top_terms"),
            "n_events",
            "n_messages",
            "n_users",
            "mean_probability",
            "first_seen",
            "last_seen",
            F.col("message").alias("example_message"),
            (F.col("copies") / F.col("n_events")).alias("example_share"),
        )
    )


def _distinctive_terms(
    documents_df: DataFrame,
    vocabulary_df: DataFrame,
    cluster_sizes_df: DataFrame,
    n_terms: int,
) -> DataFrame:
    """Return each cluster's top terms: those common within it and rarer outside it."""
    doc_fraction = F.col("count") / F.col("n_messages")
    # idf - 1 is the negative log of the fraction of all flagged messages containing the term.
    salience = doc_fraction * (F.log(doc_fraction) + F.col("idf") - 1)
    counts_df = term_counts(documents_df).groupBy("cluster", "term").count()
    term_stats_df = counts_df.join(vocabulary_df, "term").join(
        cluster_sizes_df, "cluster"
    )
    top_terms_df = top_per_group(
        term_stats_df, ["cluster"], [salience.desc(), "term"], n_terms, "place"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms_df.groupBy("cluster").agg(
        F.array_join(sorted_terms, ", ").alias("top_terms")
    )
