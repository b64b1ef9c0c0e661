"""Spherical k-means over an uncapped vocabulary. Centroids are a DataFrame with a row per term."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.metrics import total
from tonegauge.operators.frames import task_count
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.tfidf import tfidf
from tonegauge.session import cached, materialize

# Cosine similarity threshold for merging clusters, computed on square-rooted centroid weights.
MERGE_SIMILARITY = 0.55
# Stop iterating when the relative gain in total document-to-centroid similarity falls below this.
TOLERANCE = 0.005


def cluster_documents(
    documents: DataFrame, vocabulary: DataFrame, key: str, max_clusters: int
) -> DataFrame:
    """Return ``key`` and ``cluster`` for each document that shares a term with some cluster.

    ``documents`` should be materialized. ``vocabulary`` has ``term``, ``idf`` and ``doc_freq``. Its
    most frequent terms each seed a cluster, starting with several times ``max_clusters``. Clusters
    are merged while any two are near-duplicates or more than ``max_clusters`` remain, so the final
    number depends on the data.
    """
    seed_terms = (
        vocabulary.orderBy(F.desc("doc_freq"), "term").limit(3 * max_clusters).collect()
    )
    if not seed_terms:
        return documents.select(key, F.lit(0).alias("cluster")).limit(0)
    weights = tfidf(documents, TermIndex(vocabulary), key).withColumnRenamed(
        "weight", "tf"
    )
    terms_df, centroids = vocabulary, [
        (F.col("term") == row.term).cast("double") for row in seed_terms
    ]
    previous_objective = 0.0
    with cached(
        weights.repartition(task_count(documents.sparkSession), key)
    ) as doc_terms:
        while True:
            assignments = _assign_clusters(doc_terms, terms_df, centroids)
            sum_cols = [F.col(f"sum_{i}") for i in range(len(centroids))]
            terms_df = _cluster_sums(
                doc_terms.join(assignments, key), vocabulary, len(sum_cols)
            )
            norms, overlaps = _cluster_norms_and_overlaps(terms_df, sum_cols)
            groups = _merge_groups(overlaps, max_clusters)
            if len(groups) == len(sum_cols) and norms.sum() <= previous_objective * (
                1 + TOLERANCE
            ):
                return assignments
            previous_objective = norms.sum() if len(groups) == len(sum_cols) else 0.0
            centroids = [sum(sum_cols[i] for i in group) for group in groups]
            if len(groups) < len(sum_cols):
                norms = terms_df.agg(
                    *(F.sqrt(F.sum(centroid * centroid)) for centroid in centroids)
                ).first()
            centroids = [
                centroid / float(norm) for centroid, norm in zip(centroids, norms)
            ]


def _assign_clusters(
    doc_terms: DataFrame, terms_df: DataFrame, centroids: list[Column]
) -> DataFrame:
    """Assign each document to its nearest centroid, dropping those orthogonal to all centroids."""
    centroid_cols = (
        centroid.alias(f"centroid_{i}") for i, centroid in enumerate(centroids)
    )
    products = {
        f"cosine_{i}": F.expr(f"tf * centroid_{i}") for i in range(len(centroids))
    }
    cosines = TermIndex(terms_df.select("term", "idf", *centroid_cols)).sums(
        doc_terms, products
    )
    max_cosine = F.array_max(F.array(*products))
    cluster = (F.array_position(F.array(*products), max_cosine) - 1).cast("int")
    return materialize(
        cosines.filter(max_cosine > 0).withColumn("cluster", cluster).drop(*products)
    )


def _cluster_sums(
    doc_terms: DataFrame, vocabulary: DataFrame, n_clusters: int
) -> DataFrame:
    sum_cols = (
        F.expr(f"sum(if(cluster = {i}, tf, 0)) AS sum_{i}") for i in range(n_clusters)
    )
    return materialize(
        doc_terms.groupBy("term").agg(*sum_cols).join(vocabulary, "term")
    )


def _cluster_norms_and_overlaps(
    terms_df: DataFrame, sum_cols: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms of the cluster sum vectors and the Gram matrix of their square roots."""
    weight = F.col("own")
    exploded_df = terms_df.select(
        "*", F.posexplode(F.array(*sum_cols)).alias("cluster", "own")
    )
    dot_products = F.array(
        *(total(F.sqrt(weight * other_weight)) for other_weight in sum_cols)
    )
    rows = sorted(
        exploded_df.groupBy("cluster")
        .agg(F.sqrt(total(weight * weight)), dot_products)
        .collect()
    )
    return np.array([row[1] for row in rows]), np.array([row[2] for row in rows])


def _merge_groups(overlaps: np.ndarray, max_groups: int) -> list[list[int]]:
    """Group the non-empty clusters using average-linkage agglomerative clustering."""
    norms = np.sqrt(np.diag(overlaps))
    cosines = overlaps / np.maximum(np.outer(norms, norms), 1e-300)
    groups = [[cluster] for cluster in np.flatnonzero(norms).tolist()]
    while len(groups) > 1:
        similarity, target_index, source_index = max(
            (cosines[np.ix_(groups[i], groups[j])].mean(), i, j)
            for j in range(len(groups))
            for i in range(j)
        )
        if similarity < MERGE_SIMILARITY and len(groups) <= max_groups:
            break
        groups[target_index] += groups.pop(source_index)
    return groups
